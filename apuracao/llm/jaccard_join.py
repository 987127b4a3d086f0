"""Exact Jaccard join of documents' word shingles with PartEnum signatures.

Two sets with a Jaccard similarity of at least ``threshold`` differ in few
features: at most ``(1 - t) / (1 + t)`` of their summed sizes.  Sets are put
into bands of similar size, each band with its own bound ``k`` on differing
features.  The feature domain is cut into parts, and a signature is the hash
of the features that a set has in a chosen subset of parts.  With more parts
than differences, at least one subset is free of them, so every similar pair
shares a signature, and no pair is lost.

Spark groups equal signatures, and ``linking`` compares the sets that meet.  A
512-bit sketch of each set, whose differing bits never exceed the differing
features, rules out most pairs before their sets are read; sets too large for it
have a profile that grows with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.linking import PARITY, class_of, group_classes, parity_allows, parity_of, profile_of, with_components
from apuracao.llm.shared import Scratch, written
from apuracao.llm.words import hash_words, mix, shingle_sets, slices
from apuracao.operators.lookup import sized_broadcast

# Sizes in a band lie within this factor of each other.
BAND_GROWTH = 1.5


class Band(NamedTuple):
    """Sets of ``least`` to ``most`` features, which differ in at most ``differences``."""

    least: int
    most: int
    parts: int
    subsets: np.ndarray  # one row of part numbers per signature
    single: bool  # whether each subset is one part


@cache
def band_of(low: int, most: int, percent: int) -> Band:
    """Chooses parts and subsets for sets of at most ``most`` features.

    Few differences allow large subsets, which are the most selective; their
    number grows fast, so larger bounds first cut the domain into groups, one
    of which has at most its share of the differences.
    """
    differences = 2 * most * (100 - percent) // (100 + percent)
    least = ceil(low * percent / 100)
    if differences <= 5:
        parts = differences + 2
        subsets = list(combinations(range(parts), 2))
        return Band(least, most, parts, np.array(subsets), False)
    if differences <= 15:
        groups = ceil((differences + 1) / 2)
        subsets = [(3 * g + a, 3 * g + b) for g in range(groups) for a, b in ((0, 1), (0, 2), (1, 2))]
        return Band(least, most, 3 * groups, np.array(subsets), False)
    parts = differences + 3 + differences // 25  # some more than needed, as a few will be empty
    return Band(least, most, parts, np.arange(parts)[:, None], True)


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set (sorted distinct 64-bit features) in every band that it belongs to."""
    found, low, size = [], 1, len(features)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(features ^ np.uint64(0xA5A5)), dtype=np.uint64)))
    while ceil(low * percent / 100) <= size:
        most = max(low, int(low * BAND_GROWTH))
        if size <= most and 2 * most * (100 - percent) // (100 + percent):
            band = band_of(low, most, percent)
            edges = (np.arange(1, band.parts, dtype=np.float64) * (2.0 ** 64 / band.parts)).astype(np.uint64)
            cuts = np.concatenate(([0], np.searchsorted(features, edges), [size]))
            parts = sums[cuts[1:]] - sums[cuts[:-1]]
            keys = np.arange(len(band.subsets), dtype=np.uint64) + np.uint64(low << 32)
            signed = mix(parts[band.subsets].sum(axis=1, dtype=np.uint64) + mix(keys))
            empty = cuts[1:] == cuts[:-1]
            # Each difference spoils one part at most.  If more parts hold features
            # than there can be differences, a similar set agrees on one of those.
            differences = (size + min(most, size * 100 // percent)) * (100 - percent) // (100 + percent)
            found.append(signed[~empty] if band.single and (~empty).sum() > differences else signed)
        low = most + 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for rows in slices(batch):
            yield rows, list(shingle_sets(hash_words(rows.column("text")), size))


def _classes(size: int):
    def run(batches):
        for rows, sets in _sets(batches, size):
            parity = np.stack([parity_of(s) for s in sets], axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([class_of(s) for s in sets], np.uint64).view(np.int64)),
                 pa.array([profile_of(s) for s in sets], pa.binary()), *map(pa.array, parity)],
                names=["doc_id", "n_shingles", "class", "profile", *PARITY])
    return run


def _signed(size: int, percent: int):
    """Signatures of the sets of a task, those of copies once."""
    def run(batches):
        signed = set()
        for _, sets in _sets(batches, size):
            sets = {c: s for s in sets if (c := int(class_of(s))) not in signed}
            signed.update(sets)
            if not sets:
                continue
            found = [signatures(s, percent) for s in sets.values()]
            of = np.repeat(np.array(list(sets), np.uint64), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(of.view(np.int64))],
                names=["signature", "class"])
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id that links reach.  Words are lower-cased (A-Z) and split
    at ASCII white space; a text with fewer words than a shingle is one
    shingle.  Empty and null texts have no shingles and link with nothing, and
    neither does a row with a null doc_id, whose component_id is null.
    Repeated rows and equal texts share a component.  Rows that repeat a
    doc_id with another text are judged one by one.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parity = ", ".join(f"{c} long" for c in PARITY)
    with Scratch(documents.sparkSession) as scratch:
        rows = scratch.written(documents.mapInArrow(
            _classes(shingle_words), f"doc_id long, n_shingles long, class long, profile binary, {parity}"))
        sets = scratch.written(rows.where("n_shingles > 0 and doc_id is not null").groupBy(F.col("class").alias("of")).agg(
            F.min("doc_id").alias("leader"), *[F.max(c).alias(c) for c in ("n_shingles", *PARITY)]))
        named = documents.where("doc_id is not null")
        members = named.mapInArrow(_signed(shingle_words, percent), "signature long, class long")
        components = group_classes(members, sets, rows.select("class", "profile"), named, parity_allows(percent),
                                   shingle_words, percent, scratch)
        return written(with_components(rows, sets, components))


def one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only the first document of each group of near duplicates.

    A ``doc_id`` stays if one of its rows leads its group; of equal rows that
    share it, one stays.  Texts without words and rows without a ``doc_id``
    all stay.
    """
    groups = near_duplicates(documents, shingle_words, percent).where("doc_id is not null").groupBy("doc_id") \
        .agg(F.bool_or(F.col("component_id") == F.col("doc_id")).alias("leads"), F.count(F.lit(1)).alias("rows"))
    groups = written(groups.where("not leads or rows > 1"))
    copies = sized_broadcast(groups.where("not leads").select("doc_id"))
    left = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    repeated = groups.where("leads").select("doc_id")
    if repeated.isEmpty():
        return left
    repeated = sized_broadcast(repeated)
    again = left.join(repeated, "doc_id", "left_semi").select(left.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(left.columns).union(again)
