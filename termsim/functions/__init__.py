"""Column expressions for the corpus line format and landed file names."""
