"""Column expressions that decode raw feed values."""
