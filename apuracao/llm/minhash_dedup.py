"""Near duplicates by MinHash signatures: banding, verification and connected components.

Each text's shingles go through many universal hash functions.  Two sets agree
on the least value of one function with a chance that equals their Jaccard
similarity.  The minima are cut into bands; texts that agree on a whole band are
candidates.  Of each minimum one more bit is kept: similar sets agree on most of
these bits, which with another sketch rules out candidates that met by chance.  Whole shingle sets
confirm the rest, so no link is wrong.  ``BANDS`` bands of ``ROWS`` minima miss a
pair of similarity 0.8 once in 20,000 times and one of 0.85 once in 4 million.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.linking import PARITY, class_of, group_classes, parity_allows, parity_of, profile_of, with_components
from apuracao.llm.shared import Scratch, written
from apuracao.llm.words import hash_words, mix, shingle_sets, slices

BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
# 64-bit columns with one bit of each minimum.
BITS = [f"bits{k}" for k in range(HASHES // 64)]
_chance = np.random.default_rng(20240229)
# Multiply-add hashing modulo 2**32 is universal for odd factors.
_FACTORS = _chance.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _chance.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Least value of every hash function over each set (sorted distinct 64-bit features, none empty)."""
    features = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(features * _FACTORS[k] + _OFFSETS[k], starts)
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, which tells its minima and its number."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS)).copy()
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
    return keys


def least_agreement(percent: int) -> int:
    """How many of the kept bits similar sets share at least, but for six standard deviations."""
    share = (1 + percent / 100) / 2
    return int(HASHES * share - 6 * sqrt(HASHES * share * (1 - share)))


def _signed(size: int):
    def run(batches):
        for batch in batches:
            for rows in slices(batch):
                sets = list(shingle_sets(hash_words(rows.column("text")), size))
                full = np.array([len(s) > 0 for s in sets])
                keys, bits = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), len(BITS)), np.int64)
                if full.any():
                    least = minima([s for s in sets if len(s)])
                    keys[full] = band_keys(least)
                    bits[full] = np.packbits(mix(least.astype(np.uint64)).astype(np.uint8) & 1, axis=1).view(np.int64)
                signatures = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(full * BANDS))).astype(np.int32),
                                                      keys[full].reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array([class_of(s) for s in sets], np.uint64).view(np.int64)), signatures,
                     pa.array([profile_of(s) for s in sets], pa.binary()),
                     *map(pa.array, bits.T), *map(pa.array, np.stack([parity_of(s) for s in sets], axis=1))],
                    names=["doc_id", "n_shingles", "class", "signatures", "profile", *BITS, *PARITY])
    return run


def minhash_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links reach) and ``kept`` (whether that is the row's
    own).  Words are lower-cased (A-Z) and split at ASCII white space; a text
    with fewer words than a shingle is one shingle.  Empty and null texts have
    no shingles and link with nothing.  A row with a null doc_id links with
    nothing either: its component_id is null and it is kept.  Repeated rows
    share a component, and all of them count as kept or not.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bits = ", ".join(f"{c} long" for c in (*BITS, *PARITY))
    with Scratch(documents.sparkSession) as scratch:
        rows = scratch.written(documents.mapInArrow(
            _signed(shingle_words),
            f"doc_id long, n_shingles long, class long, signatures array<long>, profile binary, {bits}"))
        named = rows.where("n_shingles > 0 and doc_id is not null")
        sets = scratch.written(named.groupBy(F.col("class").alias("of")).agg(
            F.min("doc_id").alias("leader"), *[F.max(c).alias(c) for c in ("n_shingles", *BITS, *PARITY)]))
        members = named.select(F.explode("signatures").alias("signature"), "class")
        differing = " + ".join(f"bit_count(p.{c} ^ q.{c})" for c in BITS)
        alike = f"{differing} <= {HASHES - least_agreement(percent)} and {parity_allows(percent)}"
        components = group_classes(members.distinct(), sets, rows.select("class", "profile"),
                                   documents.where("doc_id is not null"), alike, shingle_words, percent, scratch)
        found = with_components(rows, sets, components)
        return written(found.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
