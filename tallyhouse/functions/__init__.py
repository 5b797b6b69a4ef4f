"""Column expressions with explicit null, case, rounding and calendar semantics."""
