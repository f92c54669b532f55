"""Column expressions and check helpers shared by the operators."""
