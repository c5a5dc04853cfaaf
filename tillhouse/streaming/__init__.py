"""Structured Streaming jobs. Each can restart at any point without data loss or duplicates."""
