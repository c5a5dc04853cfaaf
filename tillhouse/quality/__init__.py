"""Read-only data quality checks and audits, needed because Parquet does not enforce constraints."""
