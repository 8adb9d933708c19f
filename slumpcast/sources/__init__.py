"""Readers and writers for yearly files, CSV and Parquet tables, and updatable tables."""
