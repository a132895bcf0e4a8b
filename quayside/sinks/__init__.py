"""Destinations and the writers that load rows into them atomically."""
