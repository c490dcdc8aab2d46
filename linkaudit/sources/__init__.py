"""Readers and writers: Parquet tables, delimited files and the database."""
