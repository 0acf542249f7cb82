"""Readers and writers for typed tables, CSV and JSON landing files, and persisted outputs."""
