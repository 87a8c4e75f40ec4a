"""Sync pipeline stages, from landed responses to committed state and published views."""
