"""Transaction monitoring beyond amount thresholds: pattern detection, contextual checks and alert case management."""
