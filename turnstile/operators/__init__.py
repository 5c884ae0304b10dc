"""Reusable table operators: quality checks, contracts, freshness, incremental loads,
type-2 history and reports. Each takes keys and columns as arguments, so it works
on any table, not only the marketplace models."""
