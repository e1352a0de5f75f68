"""Column-expression helpers shared by operators and marts."""
