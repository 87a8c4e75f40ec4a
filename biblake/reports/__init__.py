"""Exact (non-approximate) reports on the landed API responses and the synced libraries."""
