"""Exact ranked search for benchmark items over range-maximum tables.

A block of documents has one posting list for each searched term, with the
term's impact on every document that holds it.  A sparse table over the list
answers for any interval of documents where the highest impact lies.  The sum
of these maxima over an item's terms bounds the score of every document in the
interval.

Search is best-first: the intervals with the highest bounds are taken, the
document with the highest impact in each is scored exactly, and the interval is
split there; short intervals are scored whole.  An interval whose bound can't reach the item's last place any more
is given up, so the search ends with proof.  Documents lie in the order of their
ids, which also settles equal scores.

The texts are read twice, once for the terms' statistics and once to search.
Nothing but these statistics and each task's best documents is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apuracao.llm.shared import Scratch, merge_best, written
from apuracao.llm.words import PUNCTUATION, hash_words, slices

# Terms of the items searched in one pass, repeats included, unless one item has more.
PASS_TERMS = 500_000
# Postings that one block of documents holds at most, unless one slice of texts has more.
BLOCK_POSTINGS = 1 << 20
# Intervals taken at a time, and documents of an interval that is scored whole instead of split.
STEP, SHORT = 64, 256


class Item(NamedTuple):
    item_id: int
    terms: np.ndarray  # numbers of its distinct terms
    repeats: np.ndarray


def read_items(items: list[tuple[int, str]]) -> tuple[np.ndarray, list[Item]]:
    """Sorted hashes of all terms of ``items`` (id, text), and the items as numbers of these terms."""
    words = hash_words(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    parts = np.split(terms, words.first[1:-1])
    return vocabulary, [Item(item_id, *np.unique(part, return_counts=True))
                        for (item_id, _), part in zip(items, parts, strict=True) if len(part)]


def postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice of texts: doc_ids and word counts, then document, term and frequency of every posting."""
    for batch in batches:
        for rows in slices(batch):
            words = hash_words(rows.column("text"), PUNCTUATION)
            counts = np.diff(words.first)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[at] == words.hashes
            pairs = np.repeat(np.arange(len(counts)), counts)[known] * len(vocabulary) + at[known]
            pairs, repeats = np.unique(pairs, return_counts=True)
            yield np.asarray(rows.column("doc_id")), counts, *np.divmod(pairs, len(vocabulary)), repeats


def _count(vocabulary: object):
    """Documents per term; -1 counts the documents with a word and -2 all their words."""
    def run(batches):
        uses, documents, words = np.zeros(len(vocabulary.value), np.int64), 0, 0
        for _, counts, _, term, _ in postings(batches, vocabulary.value):
            uses += np.bincount(term, minlength=len(uses))
            documents, words = documents + np.count_nonzero(counts), words + int(counts.sum())
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2])),
                                          pa.array(np.append(uses[used], [documents, words]))], names=["term", "uses"])
    return run


class Block:
    """Posting lists of several documents, one after another, with range-maximum tables over all of them."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        key = term * len(ids) + place[document]
        order = np.argsort(key)
        self.keys, self.impact = key[order], impact[order]
        self.first = np.searchsorted(self.keys, np.arange(terms + 1) * len(ids))
        # Row k of the table has the place of the highest impact among 2**k postings from each place on.
        self.table = [np.arange(len(key), dtype=np.int32)]
        longest = int(np.diff(self.first).max(initial=0))
        for k in range(1, longest.bit_length()):
            half, before = 1 << (k - 1), self.table[-1]
            left, right = before[:-half], before[half:]
            self.table.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the highest impact among the postings from ``low`` to ``high``; -1 where there are none."""
        out = np.full(low.shape, -1, np.int64)
        level = np.frexp(np.maximum(high - low, 0))[1] - 1
        for k in np.unique(level[level >= 0]):
            here = level == k
            left, right = self.table[k][low[here]], self.table[k][high[here] - (1 << k)]
            out[here] = np.where(self.impact[left] >= self.impact[right], left, right)
        return out

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: np.ndarray, count: int) -> np.ndarray:
        """Adds this block's documents to the ``count`` best ones (score, doc_id) of an item."""
        held = self.first[terms] < self.first[terms + 1]
        terms, repeats = terms[held], repeats[held]
        start, stop = np.zeros(1, np.int64), np.full(1, len(self.ids))  # documents of every open interval
        low, high = self.first[terms][None], self.first[terms + 1][None]  # and its postings by term
        top = self.highest(low, high)
        while True:
            worth = np.where(top >= 0, self.impact[top] * repeats, 0)
            bound = worth.sum(axis=1)
            open_ones = bound > 0
            if len(best) == count:
                score, doc_id = best[-1]
                open_ones &= (bound > score) | ((bound == score) & (self.ids[np.minimum(start, len(self.ids) - 1)] < doc_id))
            start, stop, low, high, top, worth, bound = (x[open_ones] for x in (start, stop, low, high, top, worth, bound))
            if not len(bound):
                return best
            take = np.zeros(len(bound), bool)
            take[np.argpartition(-bound, STEP - 1)[:STEP] if len(bound) > STEP else slice(None)] = True
            short = take & (stop - start <= SHORT)
            documents, scores = self._score(low[short], high[short], repeats)
            split = take & ~short
            # The document where one term's highest impact adds most divides the interval.
            middle = self.keys[top[split, worth[split].argmax(axis=1)]] % len(self.ids)
            keys = terms * len(self.ids) + middle[:, None]
            left, right = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys + 1)
            here = np.where(left < right, self.impact[np.minimum(left, len(self.keys) - 1)] * repeats, 0).sum(axis=1)
            best = merge_best(best, np.append(scores, here), self.ids[np.append(documents, middle)], count)
            new_low, new_high = np.concatenate((low[split], right)), np.concatenate((left, high[split]))
            start, stop, low, high, top = (np.concatenate((old[~take], new)) for old, new in (
                (start, np.append(start[split], middle + 1)), (stop, np.append(middle, stop[split])),
                (low, new_low), (high, new_high), (top, self.highest(new_low, new_high))))

    def _score(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all documents of some intervals, from their postings."""
        sizes = (high - low).ravel()
        places = np.repeat(low.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.keys[places] % len(self.ids),
                  self.impact[places] * np.repeat(np.broadcast_to(repeats, low.shape).ravel(), sizes))
        documents = np.flatnonzero(scores)
        return documents, scores[documents]


def _search(sent: object, count: int):
    def run(batches):
        vocabulary, items, weights, documents, words = sent.value
        best, parts, held = [np.zeros((0, 2), np.int64)] * len(items), [], 0

        def search_block() -> None:
            sizes = np.cumsum([0, *(len(p[0]) for p in parts)])
            ids, document, term, impact = (np.concatenate(column) for column in zip(
                *((i, d + size, t, v) for (i, d, t, v), size in zip(parts, sizes, strict=False)), strict=True))
            block = Block(ids, document, term, impact, len(vocabulary))
            for k, item in enumerate(items):
                best[k] = block.search(item.terms, item.repeats, best[k], count)

        for ids, counts, document, term, repeats in postings(batches, vocabulary):
            length = 100 - 75 + 75 * counts * documents // max(words, 1)
            impact = weights[term] * (1_000_000_000 * repeats // (1000 * repeats + 8 * length[document]))
            some = impact > 0
            parts.append((ids, document[some], term[some], impact[some]))
            held += int(some.sum())
            if held >= BLOCK_POSTINGS:
                search_block()
                parts, held = [], 0
        if held:
            search_block()
        for item, rows in zip(items, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), item.item_id, np.int64)), pa.array(rows[:, 1]),
                                              pa.array(rows[:, 0])], names=["item_id", "doc_id", "score"])
    return run


def _passes(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in groups whose texts have about ``PASS_TERMS`` terms."""
    batch, size = [], 0
    for row in items.toLocalIterator():
        batch.append((row["item_id"], row["text"]))
        size += len(row["text"].split())
        if size >= PASS_TERMS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def rank_documents(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Terms are runs of ASCII letters, digits and all other characters
    beyond ASCII; A-Z count as a-z.  With N documents that hold a term, a term
    in df of them weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``.  A
    document adds a term's weight times a saturated frequency, which counts less
    in longer texts (BM25 with k1 = 0.8 and b = 0.75), in whole numbers.  Of
    equal scores the smaller ``doc_id`` comes first; scores of 0 are left out.

    Null and empty texts have no terms.  Rows with a null id take no part.  Rows
    that repeat a ``doc_id`` are documents of their own; items that share an
    ``item_id`` are one, with the least of their texts.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null") \
        .groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    with Scratch(spark) as scratch:
        for batch in _passes(items):
            vocabulary, asked = read_items(batch)
            if not asked:
                continue
            sent = spark.sparkContext.broadcast(vocabulary)
            uses = dict(map(tuple, texts.mapInArrow(_count(sent), "term long, uses long").groupBy("term")
                            .agg(F.sum("uses")).collect()))
            total, words = uses.pop(-1, 0), uses.pop(-2, 0)
            weights = np.zeros(len(vocabulary), np.int64)
            held = np.array(list(uses), np.int64)
            weights[held] = np.floor(1000 * np.log((2 * total + 2) / (2 * np.array(list(uses.values())) + 1)))
            sent = spark.sparkContext.broadcast((vocabulary, asked, weights, total, words))
            found = found.union(scratch.written(texts.mapInArrow(_search(sent, count), found.schema)))
        first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        return written(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)
                       .select("item_id", "rank", "doc_id", "score"))
