"""The two incrementally maintained tables. Both are plain Parquet directories that allow one writer at a time."""
