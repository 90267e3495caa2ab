"""Warehouse layouts and table maintenance: partitioning, bucketing, overwrites."""
