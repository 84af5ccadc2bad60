"""Updates to an existing warehouse: dimension merges, incremental loads and corrections."""
