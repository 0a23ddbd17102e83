"""Scalar column helpers: exact decimals, UTC calendar, name patterns, JSON shapes."""
