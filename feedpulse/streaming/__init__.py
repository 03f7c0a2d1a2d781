"""Structured Streaming jobs: first-copy dedup, window metrics, archives."""
