"""Comparisons that take an aligned pair of tables and return a DataFrame."""
