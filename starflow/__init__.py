"""Spark ETL that loads distributors' weekly sales feeds into a star schema warehouse."""

__version__ = "0.1.0"
