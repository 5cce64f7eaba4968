"""Readers and writers for raw tables, source CSV files, feature sets and prediction files."""
