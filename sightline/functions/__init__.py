"""Column expressions shared by the operators: orderings, labels, time buckets."""
