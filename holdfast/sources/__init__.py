"""Readers and writers for tables, CSV exports and JSON records."""
