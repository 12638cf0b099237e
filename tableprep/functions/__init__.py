"""Column expressions for text cleaning, type conversion and validation predicates."""
