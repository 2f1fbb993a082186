"""Reusable table operators: data-quality checks and table utilities."""
