"""Column-level functions: text decoding, missing values, JSON and incidents."""
