"""Column expressions for cleaning and casting feed values, using only built-in functions (no UDFs)."""
