"""Declared schemas, table readers, CSV loading and stage files."""
