"""Classifiers on held-out rows, and benchmark leaks. Insults and benchmark items are made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from apuracao.llm import benchmark_leaks, quality, toxicity


def accuracy(scored, labels, cut=0.5):
    return np.mean([(r["score"] >= cut) == labels[r["doc_id"]] for r in scored.collect()])


def test_quality_of_held_out_texts(spark, write_text):
    rows = [(k, write_text(k, 120) if k % 3 else f"{write_text(k, 60)} " + "BUY!! NOW!! " * 40) for k in range(240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels)).where("doc_id >= 120")
    assert accuracy(scored, {k: k % 3 > 0 for k in range(240)}) > 0.97


def test_gradients_match_differences():
    chance = np.random.default_rng(0)
    rows, sizes = chance.normal(size=(9, 5)), np.array([2, 3, 4])
    labels, weights = np.array([1.0, 0.0, 1.0]), np.array([0.2, 0.5, 0.3])
    model = quality.train(rows, sizes, labels, weights, steps=3).weights
    bags = quality._bags(sizes)

    def loss():
        scores = quality._forward(model, rows, *bags)["scores"]
        return -(weights * (labels * np.log(scores) + (1 - labels) * np.log(1 - scores))).sum()
    for name, slopes in quality._gradients(model, rows, *bags, labels, weights).items():
        value, place = model[name], (0,) * model[name].ndim
        value[place] += 1e-6
        above = loss()
        value[place] -= 2e-6
        assert abs((above - loss()) / 2e-6 - slopes[place]) < 1e-6, name
        value[place] += 1e-6


def test_toxicity_of_held_out_texts(spark, write_text):
    chance, insults = random.Random(5), ["dimblewit", "gorfling", "snotbag", "zugface"]

    def text(k):
        words = write_text(k, 150).split()
        if k % 2:
            words[chance.randrange(150)] = chance.choice(insults)
        return " ".join(words)
    documents = spark.createDataFrame([(k, text(k)) for k in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).where("doc_id >= 400")
    assert accuracy(scored, {k: k % 2 > 0 for k in range(600)}) > 0.97


def test_toxic_phrases_of_ordinary_words(spark, write_text):
    """Threats made of words that ordinary texts use all the time, beside texts with a telling word."""
    chance = random.Random(6)
    threats = [write_text(8000 + k, 6, vocabulary=300) for k in range(4)]

    def text(k):
        words = write_text(k, 150, vocabulary=300).split()
        if k % 2:
            words.insert(chance.randrange(150), "gorfling" if k % 8 == 1 else chance.choice(threats))
        return " ".join(words)
    documents = spark.createDataFrame([(k, text(k)) for k in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(800)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).where("doc_id >= 800")
    assert accuracy(scored, {k: k % 2 > 0 for k in range(1200)}) > 0.9


def test_odd_rows_and_no_labels(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(odd_documents, quality.fit_quality(odd_documents, none)),
                   toxicity.score_toxicity(odd_documents, toxicity.fit_toxicity(odd_documents, none))):
        assert scored.columns == [*odd_documents.columns, "score"]
        assert all(0 <= r["score"] <= 1 for r in scored.collect())


def test_leaks_are_found_and_clean_texts_left(spark, write_text, odd_documents):
    items = [(k, write_text(1000 + k, 15 + 4 * k)) for k in range(10)]
    rows = [(k, write_text(k, 300)) for k in range(60)]
    for k, item in items:
        words = item.split()
        words[3] = "replaced"
        rows.append((100 + k, f"{write_text(500 + k, 77)} {item} {write_text(600 + k, 50)}"))
        rows.append((200 + k, f"{write_text(700 + k, 41)} {' '.join(words)} {write_text(800 + k, 90)}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()}
    assert found == {(base + k, k) for k in range(10) for base in (100, 200)}
    assert {r["doc_id"] for r in benchmark_leaks.remove_leaks(documents, benchmark).collect()} == set(range(60))
    assert benchmark_leaks.remove_leaks(odd_documents, benchmark).count() == odd_documents.count()
    assert benchmark_leaks.find_leaks(odd_documents, benchmark.limit(0)).count() == 0


def test_paraphrases_as_brute_force_finds_them(spark, write_text):
    """A tenth to a third of an item's words are replaced; brute force compares every window with every item."""
    chance = random.Random(11)
    items = [(k, write_text(3000 + k, chance.choice([16, 30, 60]))) for k in range(30)]
    documents = [(100 + k, write_text(k, 150)) for k in range(20)]
    for k, item in items:
        words = item.split()
        for place in chance.sample(range(len(words)), round(len(words) * chance.choice([0.1, 0.2, 0.25, 0.33]))):
            words[place] = write_text(chance.randrange(9999), 1)
        documents.append((k, f"{write_text(400 + k, 45)} {' '.join(words)} {write_text(600 + k, 50)}"))
    expected = set()
    for doc_id, text in documents:
        words = text.split()
        for k, item in items:
            item = item.split()
            if any(benchmark_leaks.common_subsequence(words[a:a + len(item)], item) >= 0.7 * len(item) for a in range(len(words))):
                expected.add((doc_id, k))
    found = benchmark_leaks.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(expected) > 15 and found <= expected and len(found) >= 0.9 * len(expected)


def test_quotes_of_short_items_are_found(spark, write_text):
    items = [(words * 10 + k, write_text(7000 + words * 10 + k, words)) for words in (2, 4, 6, 8, 12) for k in range(6)]
    documents = [(i, f"{write_text(i, 41 + i % 8)} {text} {write_text(500 + i, 45)}") for i, text in items]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_memory_follows_the_words_of_the_benchmark(spark):
    items = [(k, " ".join(f"w{k}x{i}" for i in range(10)), None) for k in range(3000)]
    documents = spark.createDataFrame([(1, items[7][1])], "doc_id long, text string")
    tracemalloc.start()
    space = benchmark_leaks.fit_space(documents, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A table of items by words would take 360 MB.
    assert len(space.items) == 3000 and peak < 250e6


def test_common_subsequence():
    assert benchmark_leaks.common_subsequence([1, 9, 2, 3, 8, 5], [1, 2, 3, 4, 5]) == 4
    assert benchmark_leaks.common_subsequence([], [1, 2]) == 0


def test_passages_of_empty_texts():
    features, bags = quality.passage_features(pa.array(["", None]))
    assert len(features) == 0 and bags.tolist() == [0, 0]
