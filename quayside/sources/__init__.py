"""Data sources: input table definitions, shared storage and schema discovery."""
