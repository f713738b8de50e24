"""Operational reports for the warehouse: landed files, load status and run outcomes."""
