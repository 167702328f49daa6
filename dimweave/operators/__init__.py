"""DataFrame operators: per-key reductions, keys, merges, lookups and checks."""
