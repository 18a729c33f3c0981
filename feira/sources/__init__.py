"""Declared schemas, table readers, CSV loading and table sinks."""
