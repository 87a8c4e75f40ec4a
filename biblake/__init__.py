"""Sync bibliographic libraries into Parquet tables and analyse them with Spark."""

__version__ = "1.1.0"
