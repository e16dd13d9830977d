"""Readers and writers for files, catalog tables and tables with atomic commits."""
