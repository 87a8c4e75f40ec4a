"""Recommendation, forecasting and record linkage models for the synced libraries."""
