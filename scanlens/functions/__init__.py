"""Column expressions for text, patterns, network addresses and timestamps."""
