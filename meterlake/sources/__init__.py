"""Readers and writers for the tables, files and databases that hold telemetry."""
