"""NumPy routines that tasks apply to one bounded batch or shard of rows."""
