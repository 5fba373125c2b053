"""Readers, CSV export scanning, stored tables and sinks."""
