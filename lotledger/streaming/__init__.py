"""Structured Streaming jobs that consume the topic. None of them drops late data."""
