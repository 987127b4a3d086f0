"""Exact search for the vectors with the highest inner products, by impact order.

Components are turned into whole numbers.  The index of a block of vectors has
one posting segment for each component and binary digit: the vectors whose
component has that digit set.  A segment's impact is the digit's value, and
segments are read from the highest impact down.  After each digit, all scores
are known up to what the lower digits can still add or take away.  Reading
stops once this proves that only a few vectors can be among the best; those are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apuracao.operators.reuse import reused

# Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
FOUND = "query_id long, vec_id long, score long"


def block_top(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, count: int) -> list[np.ndarray]:
    """For each query, the rows of ``vectors`` that may be among the ``count`` best.

    ``own`` is the row of the query itself, or -1; it never counts.
    """
    low = vectors.min(axis=0)
    shifted = vectors - low
    scores = np.repeat((queries @ low)[:, None], len(vectors), axis=1).astype(np.float64)
    mine = np.flatnonzero(own >= 0)
    scores[mine, own[mine]] = -np.inf
    adds, takes = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
    open_ones, found = np.arange(len(queries)), [np.zeros(0, np.int64)] * len(queries)
    count = min(count, len(vectors))
    for digit in range(int(shifted.max()).bit_length() - 1, -1, -1):
        segments = ((shifted >> digit) & 1).astype(np.float64)
        scores += (queries[open_ones] << digit).astype(np.float64) @ segments.T
        rest = (1 << digit) - 1
        # The lowest score that is sure to be reached by `count` vectors.
        sure = np.partition(scores, -count, axis=1)[:, -count] + takes[open_ones] * rest
        possible = scores + (adds[open_ones] * rest)[:, None] >= sure[:, None]
        few = (possible.sum(axis=1) <= 16 * count) | (digit == 0)
        for row in np.flatnonzero(few):
            found[open_ones[row]] = np.flatnonzero(possible[row] & np.isfinite(scores[row]))
        open_ones, scores = open_ones[~few], scores[~few]
        if not len(open_ones):
            return found
    for row, query in enumerate(open_ones):  # all vectors are equal
        found[query] = np.flatnonzero(np.isfinite(scores[row]))
    return found


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components at the end are 0."""
    parts = rows.column("components").to_pylist()
    out = np.zeros((len(parts), width), np.int64)
    for row, part in zip(out, parts, strict=True):
        row[:len(part)] = part
    return out


def _searcher(count: int):
    def run(table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("is_query"))
        queries, vectors = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        answer = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            width = max(len(v) for v in table.column("components").to_pylist())
            asked, known = _matrix(queries, width), _matrix(vectors, width)
            query_ids, ids = (np.asarray(t.column("vec_id")) for t in (queries, vectors))
            order = np.argsort(ids)
            ids, known = ids[order], known[order]
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            rows = block_top(known, asked, np.where(ids[at] == query_ids, at, -1), count)
            for query, query_id, possible in zip(asked, query_ids, rows, strict=True):
                scores = known[possible] @ query
                best = np.lexsort((ids[possible], -scores))[:count]
                answer["query_id"].append(np.full(len(best), query_id))
                answer["vec_id"].append(ids[possible][best])
                answer["score"].append(scores[best])
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in answer.items()})
    return run


def search_top(vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256) -> DataFrame:
    """The ``count`` best matches among all ``vectors`` for those for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers).  A
    component ``x`` counts as ``floor(scale * x)``, and scores are inner
    products.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; of equal scores the smaller ``vec_id`` comes first.

    Vectors that are null, or hold a null, NaN or infinite component, and those
    with a null ``vec_id`` take no part.  Shorter vectors count as filled up
    with 0.  Rows that share a ``vec_id`` are one vector, the smallest of them.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = reused(vectors.where(F.col("vec_id").isNotNull() & F.coalesce(valid, F.lit(False)))
                  .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
                  .select("vec_id", whole.alias("components"), is_query.alias("is_query")))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, parts = (max(1, -(-size // most)) for size, most in zip(sizes, (BLOCK_VECTORS, BLOCK_QUERIES), strict=True))
    # Each block of vectors meets each block of queries in a group of its own.
    place = F.xxhash64("vec_id")

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    known = rows.select("vec_id", "components", F.lit(False).alias("is_query"), F.pmod(place, F.lit(blocks)).alias("block"),
                        F.explode(numbers(parts)).alias("part"))
    asked = rows.where("is_query").select("vec_id", "components", "is_query",
                                          F.explode(numbers(blocks)).alias("block"),
                                          F.pmod(place, F.lit(parts)).alias("part"))
    found = known.union(asked).groupBy("block", "part").applyInArrow(_searcher(count), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
