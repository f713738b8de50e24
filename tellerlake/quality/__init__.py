"""Data quality checks: key uniqueness, value validation, referential integrity and row reconciliation."""
