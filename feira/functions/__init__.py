"""Column expressions: calendar rules, labels and codes, exact sums and rounding."""
