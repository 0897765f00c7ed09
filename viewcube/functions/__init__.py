"""Column expressions: parsing, keys, model factors and derived features."""
