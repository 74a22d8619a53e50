"""Readers and writers for CSV exports, Parquet inputs, warehouse tables and SQL databases."""
