"""Tools to rebuild, query, audit and repair SCD Type 2 history tables."""
