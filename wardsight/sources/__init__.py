"""Storage I/O: CSV and Parquet layers, catalog registration, and tables with atomic commits."""
