"""Column expressions used by the operators: all native Spark functions."""
