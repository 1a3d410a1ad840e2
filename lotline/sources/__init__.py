"""Readers for tables, delivered files, map extracts and databases."""
