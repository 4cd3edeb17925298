"""Data I/O: schemas, CSV and Parquet input, scratch tables and published snapshots."""
