"""DuckDB SQL stating what some jobs return, over views of the same tables.

Each ``<job>.sql`` file is a plain SELECT over views named ``section_votes``,
``candidates`` and ``vote_file_lines``; the tests run it beside the Spark job
and compare the rows.  Stored registry order is ``row_number() OVER ()`` of
the scan, which DuckDB keeps in insertion order.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every SQL file beside this module."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
