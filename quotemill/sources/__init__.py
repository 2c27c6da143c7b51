"""Readers and writers for Parquet tables, CSV and JSON files, the raw archive and published snapshots."""
