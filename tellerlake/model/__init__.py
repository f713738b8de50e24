"""Warehouse data model: feeds, gold tables, monitoring rules and business dates."""
