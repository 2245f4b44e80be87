"""Readers and writers for tables, CSV files, message topics and output directories."""
