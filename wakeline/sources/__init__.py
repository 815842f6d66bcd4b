"""Data sources and sinks: the archive, raw files, lake tables and databases."""
