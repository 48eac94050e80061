"""Column expressions for comparing, parsing and classifying individual values."""
