"""Column expressions for string parsing, exact arithmetic and wall-clock timestamps."""
