"""Jobs that modify the warehouse: staging, loading, repairing and publishing."""
