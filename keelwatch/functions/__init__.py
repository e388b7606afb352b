"""Column expressions: scores, ratios, moments and splits."""
