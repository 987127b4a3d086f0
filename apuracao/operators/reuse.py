"""Materialising a reduced table that several aggregates read.

Without it, every aggregate over a derived table re-runs the whole lineage
down to the vote scan.  Checkpointing writes the table once to the session's
checkpoint folder (shared storage on a cluster) and cuts the lineage, so a
lost executor does not recompute it either.  Only for reduced tables, such as
one row per municipality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from apuracao.session import ensure_checkpoint_dir


def reused(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, for inputs read more than once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
