"""Raw input readers and Parquet table storage."""
