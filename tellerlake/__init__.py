"""Spark jobs for a bank's medallion data warehouse and transaction monitoring."""

__version__ = "0.1.0"
