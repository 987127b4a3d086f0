"""Structured Streaming versions of the municipal totals and the group comparison."""
