"""Structured Streaming jobs that incrementally update store tables."""
