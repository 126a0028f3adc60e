"""Table schemas, readers, typing of raw input and Parquet sinks."""
