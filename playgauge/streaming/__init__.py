"""Structured Streaming jobs that consume the crawler's live output."""
