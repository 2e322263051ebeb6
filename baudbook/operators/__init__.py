"""Domain-agnostic DataFrame operators that maintain parallelism on skewed data."""
