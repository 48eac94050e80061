"""Jobs that train models on the differences between two tables."""
