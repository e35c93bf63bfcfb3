"""Data I/O: declared schemas, CSV and Parquet tables, and working directories."""
