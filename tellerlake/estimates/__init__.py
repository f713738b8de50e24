"""Sketch-based approximations for aggregations whose exact versions would shuffle too much data."""
