"""Table-level operators, one module per workload."""
