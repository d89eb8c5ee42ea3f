"""Readers and writers for CSV deliveries, Parquet extracts and data lake tables."""
