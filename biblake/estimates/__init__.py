"""Approximate queries that shuffle a fixed-size sketch per group instead of raw values."""
