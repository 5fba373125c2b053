"""Structured Streaming versions of loading and the year-month reports."""
