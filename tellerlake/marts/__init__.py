"""Gold tables and reports built from the current state of the feeds."""
