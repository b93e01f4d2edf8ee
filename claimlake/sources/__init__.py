"""I/O for the source manifest, ZIP archives, CSV files, Parquet tables and the catalog."""
