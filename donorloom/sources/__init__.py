"""Scans of the raw tenant tables and the table sinks."""
