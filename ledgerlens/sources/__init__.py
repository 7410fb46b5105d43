"""Declared table schemas, reading and current rows, loading, sinks and SQL access."""
