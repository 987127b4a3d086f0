"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(normalise(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in ("section_votes", "candidates", "vote_file_lines", "standard_file_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql)
    cols = [c[0] for c in result.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=repr)
    return cols, rows
