"""Column expressions. Each takes the names of its input columns and returns a ``Column``."""
