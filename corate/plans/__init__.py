"""Query plan helpers for the operators: skew joins, ordered aggregates and lineage truncation."""
