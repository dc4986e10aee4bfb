"""Structured Streaming jobs that process crawl logs as they arrive."""
