"""Readers and writers for landed responses, JSON and CSV files, and committed tables."""
