"""Column expressions: number parsing and vector measures."""
