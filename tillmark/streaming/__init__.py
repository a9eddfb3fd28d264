"""Structured Streaming jobs that update stored reports as feed data arrives."""
