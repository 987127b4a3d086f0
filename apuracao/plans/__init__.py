"""The analyses: one function per result table, each a DataFrame plan."""
