"""Column-expression helpers shared by the readers and operators."""
