"""Readers and writers for input tables, export files, persisted results and intermediate data."""
