"""Reusable column expressions and aggregates shared by the operators."""
