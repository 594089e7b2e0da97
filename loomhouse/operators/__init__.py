"""Generic DataFrame operators: keyed upserts, surrogate keys, lookups,
top-value per group and connected components."""
