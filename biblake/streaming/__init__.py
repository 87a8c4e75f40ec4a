"""Streaming jobs that incrementally update tables as records land."""
