"""The published jobs: loading, staging, marts, checks and reports."""
