"""Readers and writers for records, landing files, API responses and tables."""
