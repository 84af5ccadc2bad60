"""Readers and writers for strict CSV, Parquet inputs, scratch storage and warehouse tables."""
