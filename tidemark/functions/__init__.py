"""Column expressions that normalise feed values."""
