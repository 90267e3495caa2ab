"""Batch jobs, one module per subject area."""
