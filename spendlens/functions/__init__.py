"""Column expressions: amount parsing, codes, keywords and measures."""
