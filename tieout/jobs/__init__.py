"""Batch jobs that run comparisons, store their results and report on them."""
