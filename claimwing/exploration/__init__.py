"""Descriptive statistics for the cleaned flights."""
