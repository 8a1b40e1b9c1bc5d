"""Readers and writers: the project's tables with declared schemas, and CSV exports."""
