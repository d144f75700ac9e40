"""Data sources and sinks: tables, dumps, databases and the output store."""
