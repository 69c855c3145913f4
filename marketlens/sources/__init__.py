"""Declared schemas, table readers and text/CSV sources and sinks."""
