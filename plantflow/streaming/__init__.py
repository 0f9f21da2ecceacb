"""Structured Streaming jobs that keep the summaries current as exports arrive."""
