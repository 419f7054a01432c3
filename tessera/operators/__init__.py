"""Reusable relational steps: filters, joins, aggregates, windows and checks."""
