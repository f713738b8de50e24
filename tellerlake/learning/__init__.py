"""Models trained on transactions. Each is stored as a table and applied as a native column expression."""
