"""Domain-independent DataFrame operators designed to avoid task skew from hot keys."""
