"""Column expressions shared by the operators: rounding, geometry, code tables."""
