"""Data sources and sinks: CSV, Parquet folders, the warehouse and databases."""
