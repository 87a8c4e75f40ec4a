"""I/O for landed API responses and tables."""
