"""Text and Parquet readers, and result storage."""
