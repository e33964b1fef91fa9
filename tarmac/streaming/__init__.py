"""Incremental jobs over a landing folder of on-time files (Structured Streaming)."""
