"""Structured Streaming jobs: landing, merging and keeping figures current."""
