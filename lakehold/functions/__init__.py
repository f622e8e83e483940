"""Column expressions: lenient and strict text readers, line totals, exact money sums."""
