"""Column expressions: vote sums, shares, rounding, gender flags and p-values."""
