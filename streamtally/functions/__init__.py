"""Column expressions for parsing ranking and word lines."""
