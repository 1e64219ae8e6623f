"""Table locations, column layouts and Parquet I/O."""
