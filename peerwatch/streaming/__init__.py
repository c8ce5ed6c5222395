"""Structured Streaming jobs that update stored tables and alerts as payments arrive."""
