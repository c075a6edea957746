"""Column expressions: calendar parts, exact ratios and text parsing."""
