"""Readers and writers: Parquet folders, catalog tables and landed JSON lines."""
