"""Data sources and result storage for comparisons."""
