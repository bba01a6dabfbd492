"""Data sources and sinks: Parquet directories, file streams and SQL databases."""
