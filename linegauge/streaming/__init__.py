"""Structured Streaming jobs that update tables as inspection reports arrive."""
