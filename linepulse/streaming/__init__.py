"""Structured Streaming queries for the feeds and live tables."""
