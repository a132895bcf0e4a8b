"""Structured Streaming sources and exactly-once sinks."""
