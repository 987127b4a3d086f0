"""Reusable DataFrame operators: sized lookups, ordered running totals,
exact group statistics, two-sample tests, resampling and small models."""
