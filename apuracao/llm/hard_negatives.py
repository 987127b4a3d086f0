"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest.  Its hard
negatives for one positive are the best rows of other labels that score close to
that positive, but not above it.

Each task holds a block of rows with one sorted list per dimension.  For an
anchor, every list is read from the end at which the anchor's component adds
most.  A row that turns up in any list is scored exactly at once.  No unseen row
can score above the threshold, the anchor's product with the values last read.
Reading stops once the threshold is strictly below the last place of every
window of scores that is still open.

Anchors are sent to the blocks in batches of a bounded size; the rows are never
copied or shuffled for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apuracao.llm.shared import Scratch, merge_best, written

# Numbers that one batch of anchors holds at most.
BATCH_NUMBERS = 4_000_000
NONE = np.iinfo(np.int64).min


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix; missing components at the end are 0."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


class Block:
    """Rows with a sorted list of them for every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Sorted access in growing steps: newly seen rows, their scores, and the threshold after the step."""
        used = np.flatnonzero(anchor)
        upwards, weights = anchor[used] < 0, anchor[used]
        seen, depth, size = np.zeros(len(self.ids), bool), 0, len(self.ids)
        while depth < size:
            upto = min(size, max(16, 4 * depth))
            now = np.zeros(size, bool)
            now[self.lists[depth:upto, used[upwards]]] = True
            now[self.lists[size - upto:size - depth, used[~upwards]]] = True
            if upto == size:
                now[:] = True  # also rows that only differ where the anchor is 0
            new = np.flatnonzero(now & ~seen)
            seen[new] = True
            last = self.sorted[np.where(upwards, upto - 1, size - upto), used]
            yield new, self.vectors[new] @ anchor, NONE if upto == size else int(last @ weights)
            depth = upto


def search(block: Block, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
           best: list[np.ndarray], count: int) -> list[np.ndarray]:
    """Adds the block's ``allowed`` rows to the ``best`` ones of each window of scores (lowest, highest)."""
    best = list(best)
    for rows, scores, threshold in block.read(anchor):
        rows, scores = rows[allowed[rows]], scores[allowed[rows]]
        floor = []
        for k, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                best[k] = merge_best(best[k], scores[inside], block.ids[rows[inside]], count)
            floor.append(best[k][-1, 0] if len(best[k]) == count else low)
        if threshold < min(floor):
            break
    return best


def _searcher(anchors: object, count: int, same_label: bool):
    """Best rows of one partition for every anchor and window; ``anchors`` is a broadcast list of them."""
    def run(batches):
        asked = anchors.value
        best = [[np.zeros((0, 2), np.int64)] * len(windows) for _, _, _, windows in asked]
        width = max(len(vector) for _, _, vector, _ in asked)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("components"), width)
            block = Block(np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), vectors)
            for k, (vec_id, label, vector, windows) in enumerate(asked):
                allowed = (block.labels == label) & (block.ids != vec_id) if same_label else block.labels != label
                anchor = np.pad(vector, (0, vectors.shape[1] - len(vector)))
                best[k] = search(block, anchor, allowed, [w[1:] for w in windows], best[k], count)
        for (vec_id, _, _, windows), found in zip(asked, best, strict=True):
            for (positive, _, high), rows in zip(windows, found, strict=True):
                own = np.full(len(rows), 1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own * vec_id), pa.array(own * positive), pa.array(own * high),
                     pa.array(rows[:, 1]), pa.array(rows[:, 0])],
                    names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _best(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool, scratch: Scratch) -> DataFrame:
    """The first ``count`` rows of each anchor's windows, of its own label or of all others.

    ``anchors`` has ``vec_id``, ``label``, ``components`` and ``windows``, a
    list of positive_id, lowest and highest score.  It reaches the tasks in
    batches of at most ``BATCH_NUMBERS`` numbers.
    """
    spark, parts, batch, size = rows.sparkSession, [], [], 0
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"

    def search_batch() -> None:
        sent = spark.sparkContext.broadcast(batch)
        parts.append(scratch.written(rows.mapInArrow(_searcher(sent, count, same_label), schema)))
        sent.destroy()

    for row in anchors.toLocalIterator():
        batch.append((row["vec_id"], row["label"], np.array(row["components"], np.int64), list(map(tuple, row["windows"]))))
        size += len(row["components"]) + 2 * count * max(1, len(row["windows"]))
        if size >= BATCH_NUMBERS:
            search_batch()
            batch, size = [], 0
    if batch:
        search_batch()
    found = spark.createDataFrame([], schema)
    for part in parts:
        found = found.union(part)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, count: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``count`` best positives, the ``count`` best hard negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (an array of
    numbers); ``is_anchor`` may read all its columns.  A component ``x`` counts as
    ``floor(scale * x)``, and scores are inner products.  A negative has another
    label than the anchor and at least ``least_percent`` of the positive's
    score, but no more than all of it.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; of equal scores the smaller ``vec_id`` comes first.

    Rows with a null ``vec_id``, label or vector, or with a null, NaN or
    infinite component, take no part.  Shorter vectors count as filled up with
    0.  Rows that share a ``vec_id`` are one row, the smallest of them.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    with Scratch(vectors.sparkSession) as scratch:
        usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(valid, F.lit(False)))
        rows = scratch.written(
            usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("long").alias("label"), whole.alias("components"), is_anchor.alias("anchor")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
        known, anchors = rows.select("vec_id", "label", "components"), rows.where("anchor").drop("anchor")
        everything = F.expr(f"array(struct(-1L as positive_id, {NONE + 1}L as low, {-NONE - 1}L as high))")
        positives = scratch.written(_best(known, anchors.withColumn("windows", everything), count, True, scratch)
                                    .select("anchor_id", F.col("vec_id").alias("positive_id"), "score"))
        low = F.expr(f"({least_percent} * score + 99) div 100")  # rounded up, as scores below 0 have no window
        windows = positives.where("score >= 0").groupBy("anchor_id").agg(
            F.collect_list(F.struct("positive_id", low.alias("low"), F.col("score").alias("high"))).alias("windows"))
        found = _best(known, anchors.join(windows, F.expr("vec_id = anchor_id")).drop("anchor_id"), count, False, scratch)
        return written(found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                    "positive_score", F.col("score").alias("negative_score")))
