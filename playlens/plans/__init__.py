"""DataFrame-to-DataFrame plans, one module per workload."""
