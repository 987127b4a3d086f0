"""Ranked search and hard negatives against brute force; all texts and vectors are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from apuracao.llm import hard_negatives, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked(documents, items, count):
    held = [(doc_id, terms(text)) for doc_id, text in documents]
    total, words = sum(1 for _, t in held if t), sum(t.total() for _, t in held)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            length = 25 + 75 * own.total() * total // max(words, 1)
            scores.append((-sum(
                repeats * floor(1000 * log((2 * total + 2) / (2 * sum(t in o for _, o in held) + 1)))
                * (10 ** 9 * own[t] // (1000 * own[t] + 8 * length)) for t, repeats in terms(text).items()), doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1) if score}
    return found


@pytest.mark.parametrize("short", [1, 256])
def test_ranking_equals_brute_force(spark, write_text, monkeypatch, short):
    monkeypatch.setattr(ranked_search, "SHORT", short)
    texts = [write_text(k, random.Random(k).choice([0, 1, 5, 40, 300]), 60) for k in range(150)]
    texts += [texts[4]] * 40 + ["W1,w1;É\tw2", "é É", None, "", "...", "w3 " * 5000]
    documents = [(1000 - k, text) for k, text in enumerate(texts)]
    items = [(1, write_text(500, 30, 60)), (2, "w1 w1 W1 É"), (3, None), (4, "absent"), (5, texts[4]), (6, "!"), (7, "é")]
    ranks = ranked_search.rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3),
        spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0)), 7)
    assert {tuple(r) for r in ranks.collect()} == ranked(documents, items, 7)


def test_ranking_of_odd_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "word a"), (1, "word"), (None, "word")], "item_id long, text string")
    found = ranked_search.rank_documents(odd_documents, items)
    assert {(r["item_id"], r["doc_id"]) for r in found.collect()} == {(1, 3)} and found.count() == 2
    assert ranked_search.rank_documents(odd_documents.limit(0), items).count() == 0
    assert ranked_search.rank_documents(odd_documents, items.limit(0)).count() == 0


def mined(rows, anchors, count):
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(v @ vector), k, other) for k, (other, v) in rows.items() if k != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:count]:
            hard = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:count]
            found |= {(anchor, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(hard, 1)}
    return found


def test_negatives_equal_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = np.round(chance.normal(size=(400, 6)), 1)
    vectors[50:90], vectors[90:95], vectors[95] = vectors[0], 0, [9, 0, 0, 0, 0, 0]
    labels = chance.integers(0, 3, 400)
    rows = {k: (int(labels[k]), np.floor(256 * vectors[k]).astype(int)) for k in range(400)}
    table = [(k, v.tolist(), int(label), 0) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table += [table[7], (900, None, 1, 0), (910, [1.0, None], 1, 0), (920, [float("nan")], 1, 0), (930, [9.0], None, 0),
              (None, [9.0], 1, 0)]
    data = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    found = hard_negatives.hard_negatives(data, F.col("vec_id") % 10 == 0, 4)
    assert sorted(map(tuple, found.collect())) == sorted(mined(rows, range(0, 400, 10), 4))
    assert hard_negatives.hard_negatives(data.limit(0), F.lit(True)).count() == 0


def test_reading_stops_early_only_with_proof():
    # One row adds most in every dimension, so the threshold soon falls below it.
    vectors = np.random.default_rng(5).integers(-50, 50, (2000, 4))
    vectors[77] = [500, -500, 500, -500]
    block = hard_negatives.Block(np.arange(2000), np.zeros(2000, int), vectors)
    anchor, seen = np.array([3, -2, 1, -1]), 0
    for rows, _, threshold in block.read(anchor):
        seen += len(rows)
        if threshold < 3500:
            break
    assert seen < 200
    best = hard_negatives.search(block, anchor, np.ones(2000, bool), [(-10 ** 9, 10 ** 9)], [np.zeros((0, 2), int)], 1)
    assert best[0].tolist() == [[3500, 77]]
