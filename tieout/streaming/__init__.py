"""Structured Streaming jobs that update comparisons incrementally as data arrives."""
