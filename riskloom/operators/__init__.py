"""Domain-agnostic DataFrame operators that return exact results on skewed data."""
