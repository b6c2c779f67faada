"""Spark jobs for a supply-chain star schema, data quality checks and reports."""

__version__ = "0.1.0"
