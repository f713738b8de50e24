"""Graph analysis of risk propagation through customer relationships and transfers between accounts."""
