"""Reports on each client's latest purchase at a store and their total spend."""
