"""Readers and writers for input tables, the raw lake, curated Parquet, warehouse tables and scratch space."""
