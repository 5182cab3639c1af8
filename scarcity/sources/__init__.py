"""Readers and writers: the Parquet tables, listing pages and the snapshot CSV archive."""
