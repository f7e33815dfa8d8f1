"""Cleaning rules, quality checks, distances and corrections for flight records with standardised column names."""
