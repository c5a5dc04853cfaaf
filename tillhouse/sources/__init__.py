"""Data sources and sinks: CSV feeds, Parquet snapshots and the warehouse."""
