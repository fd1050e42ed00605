"""Readers and writers for the behaviour log and published tables."""
