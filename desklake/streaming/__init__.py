"""Incremental jobs on Structured Streaming (process all available input, then stop)."""
