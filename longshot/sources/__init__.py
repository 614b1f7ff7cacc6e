"""Readers and writers for landed Parquet, versioned tables and serving stores."""
