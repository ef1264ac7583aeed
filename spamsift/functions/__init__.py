"""Column-level building blocks (patterns, text expressions, hashing)."""
