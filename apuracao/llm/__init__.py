"""Spark operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this package depends on it.
"""
