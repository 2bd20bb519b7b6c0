"""I/O for CSV layers, Parquet exports, persisted tables and scratch storage."""
