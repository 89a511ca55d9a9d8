"""Readers of landed files, incremental landing and table sinks."""
