"""Read input data and persist results, models and intermediate tables."""
