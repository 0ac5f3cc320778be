"""Relational operators of the KPI warehouse, each a pure DataFrame function."""
