"""Benchmark items that documents quote or paraphrase, found in a latent space.

1. One pass over all documents counts the benchmark's words and multiplies the
   corpus' passage-by-word matrix with a random one.  This sketch gives the
   directions in which passages vary most (a randomised singular value
   decomposition), weighted by inverse passage frequency.
2. A second pass moves windows over every text.  Windows near an item by
   cosine in that space are compared with it word by word: the longest common
   subsequence must cover most of the item, and if the item has an answer, most
   of its words must be there.

Only benchmark words have directions; no other word adds to a product with an
item.  Words count by their 64-bit hashes, A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.words import Words, hash_words, slices

RANK = 64
# Windows are made of steps of this many words: 2, 4 and 8 steps long.
STEP = 8
SPANS = (2, 4, 8)
PASSAGE = 32
# Items of so many words or fewer also get windows of their own length from every word on:
# in longer ones, the words around a quote outweigh it.
SHORT = 12
# Items that are searched for at a time; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000
_SLICE = 1 << 19
LEAKS = "doc_id long, item_id long, cosine double, lcs_share double, answer_share double"


class Item(NamedTuple):
    item_id: int
    words: list[int]
    answer: set[int]


class Space(NamedTuple):
    """Words of the benchmark (sorted hashes), their weights and directions, and its items."""

    words: np.ndarray
    weights: np.ndarray
    directions: np.ndarray
    items: list[Item]
    vectors: np.ndarray
    lengths: np.ndarray
    # For each length up to ``SHORT``: numbers of the items, and which words of the benchmark they have.
    short: list[tuple[int, np.ndarray, np.ndarray]]


def _find(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those hashes that are in the vocabulary, and their word numbers."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == hashes)
    return found, at[found]


def _groups(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word's run of ``size`` words, counted through all texts, and each text's first run."""
    counts = np.diff(words.first)
    first = np.concatenate(([0], np.cumsum(-(-counts // size))))
    within = np.arange(len(words.hashes)) - np.repeat(words.first[:-1] - words.first[0], counts)
    return np.repeat(first[:-1], counts) + within // size, first


def _sketcher(vocabulary: np.ndarray):
    def run(batches):
        chance = np.random.default_rng(7).standard_normal((len(vocabulary), RANK)).astype(np.float32)
        sketch = np.zeros((len(vocabulary), RANK))
        counts, passages = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for rows in slices(batch, max_bytes=_SLICE):
                words = hash_words(rows.column("text"))
                of, first = _groups(words, PASSAGE)
                passages += int(first[-1])
                found, term = _find(vocabulary, words.hashes)
                if not len(found):
                    continue
                counts += np.bincount(term, minlength=len(vocabulary))
                of = of[found]
                starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
                rows_of = np.add.reduceat(chance[term], starts)
                place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(of))))
                order = np.argsort(term, kind="stable")
                term = term[order]
                starts = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))
                sketch[term[starts]] += np.add.reduceat(rows_of[place[order]], starts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], passages)),
             *(pa.array(np.append(column, 0.0)) for column in sketch[used].T)],
            names=["term", "uses", *(f"d{k}" for k in range(RANK))])
    return run


def _item_words(texts: list[str]) -> list[np.ndarray]:
    words = hash_words(pa.array(texts, pa.string()))
    return np.split(words.hashes, words.first[1:-1])


def fit_space(documents: DataFrame, items: list[tuple[int, str, str | None]]) -> Space:
    """Learns the latent space of benchmark ``items`` (id, text, answer) from all documents."""
    texts = _item_words([text for _, text, _ in items])
    vocabulary = np.unique(np.concatenate(texts))
    sums = [F.sum(f"d{k}").alias(f"d{k}") for k in range(RANK)]
    columns = ", ".join(f"d{k} double" for k in range(RANK))
    rows = documents.select("text").mapInArrow(_sketcher(vocabulary), f"term long, uses long, {columns}") \
        .groupBy("term").agg(F.sum("uses").alias("uses"), *sums).toPandas().to_numpy()
    term = rows[:, 0].astype(np.int64)
    passages = max(1.0, rows[term < 0, 1].sum())
    uses, sketch = np.zeros(len(vocabulary)), np.zeros((len(vocabulary), RANK))
    uses[term[term >= 0]], sketch[term[term >= 0]] = rows[term >= 0, 1], rows[term >= 0, 2:]
    weights = np.log1p(passages / (1 + uses))

    # The benchmark's own passages count as much as the whole corpus.
    numbered = [np.searchsorted(vocabulary, words) for words in texts]
    chance, own = np.random.default_rng(7).standard_normal((len(vocabulary), RANK)), np.zeros((len(vocabulary), RANK))
    for terms in numbered:
        np.add.at(own, terms, chance[terms].sum(axis=0))
    corpus, own = sketch * weights[:, None], own * weights[:, None]
    sketch = corpus / (np.linalg.norm(corpus) or 1) + own / np.linalg.norm(own)
    directions = np.linalg.svd(sketch, full_matrices=False)[0] * weights[:, None]
    vectors = np.array([directions[terms].sum(axis=0) for terms in numbered])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    found = []
    answers = _item_words([answer or "" for _, _, answer in items])
    for (item_id, _, _), words, answer in zip(items, texts, answers, strict=True):
        found.append(Item(item_id, words.tolist(), set(answer.tolist())))
    lengths, short = np.array([len(t) for t in texts]), []
    for length in np.unique(lengths[lengths <= SHORT]):
        alike, own = np.flatnonzero(lengths == length), np.zeros(len(vocabulary), bool)
        own[np.concatenate([numbered[k] for k in alike])] = True
        short.append((int(length), alike, own))
    return Space(vocabulary, weights.astype(np.float32), directions.astype(np.float32), found,
                 vectors.astype(np.float32), lengths, short)


def common_subsequence(words: list[int], item: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = state = (1 << len(item)) - 1
    for word in words:
        hit = state & places.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def _vectors(space: Space, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Unit vectors of the windows that hold the benchmark words from ``low`` to ``high``."""
    vectors = np.zeros((len(low), RANK), np.float32)
    for row, (a, b) in enumerate(zip(low, high, strict=True)):
        vectors[row] = space.directions[term[a:b]].sum(axis=0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _near_short(space: Space, words: Words, cosine: float, share: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Windows near a short item and just as long, as ``_near`` gives them."""
    if not space.short:
        return
    found, term = _find(space.words, words.hashes)
    weights = np.full(len(words.hashes), np.mean(space.weights ** 2), np.float64)
    weights[found] = space.weights[term] ** 2
    total = np.concatenate(([0.0], np.cumsum(weights)))
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for length, items, own in space.short:
        of_items = np.zeros(len(weights))
        of_items[found[own[term]]] = weights[found[own[term]]]
        known = np.concatenate(([0.0], np.cumsum(of_items)))
        begin = np.arange(max(0, len(weights) - length + 1))
        begin = begin[text_of[begin] == text_of[begin + length - 1]]
        begin = begin[known[begin + length] - known[begin] >= share * (total[begin + length] - total[begin])]
        for part in np.split(begin, range(1024, len(begin), 1024)):
            vectors = _vectors(space, term, np.searchsorted(found, part), np.searchsorted(found, part + length))
            near = vectors @ space.vectors[items].T
            for row, item in zip(*np.nonzero(near >= cosine), strict=True):
                yield text_of[part[row]], part[row], part[row] + length, items[item], float(near[row, item])


def _near(space: Space, words: Words, cosine: float, share: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Windows near an item: ``(text, first word, last word, item, cosine)``."""
    step_of, first = _groups(words, STEP)
    steps = int(first[-1])
    found, term = _find(space.words, words.hashes)
    known = np.bincount(step_of[found], space.weights[term] ** 2, steps)
    others = np.bincount(step_of, minlength=steps) - np.bincount(step_of[found], minlength=steps)
    total = known + others * float(np.mean(space.weights ** 2))
    known, total = (np.concatenate(([0.0], np.cumsum(x))) for x in (known, total))
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for span in SPANS:
        begin = np.arange(steps)
        end = np.minimum(begin + span, first[text_of + 1])
        # A window whose weight lies mostly in other words is near no item.
        begin = np.flatnonzero((known[end] - known[begin] >= share * (total[end] - total[begin])) & (known[end] > known[begin]))
        fits = np.flatnonzero((space.lengths <= 12 * span) & ((space.lengths > 6 * span) | (span == SPANS[0]))
                              if span != SPANS[-1] else space.lengths > 6 * span)
        if not len(fits):
            continue
        for part in np.split(begin, range(1024, len(begin), 1024)):
            vectors = _vectors(space, term, np.searchsorted(step_of[found], part), np.searchsorted(step_of[found], end[part]))
            near = vectors @ space.vectors[fits].T
            for row, item in zip(*np.nonzero(near >= cosine), strict=True):
                text = text_of[part[row]]
                at = words.first[text] + STEP * (part[row] - first[text])
                yield text, at, min(at + STEP * span, words.first[text + 1]), fits[item], float(near[row, item])


def _leaks(space: Space, texts: pa.Array, cosine: float, min_lcs: float, min_answer: float) -> dict:
    """Best match of every text and item: ``{(text, item id): (cosine, common share, answer share)}``."""
    words, best = hash_words(texts), {}
    if not len(words.hashes):
        return best
    windows = chain(_near(space, words, cosine, share=0.4), _near_short(space, words, cosine, share=0.4))
    for text, begin, end, number, near in windows:
        item = space.items[number]
        around = len(item.words) // 2
        passage = words.hashes[max(words.first[text], begin - around):min(words.first[text + 1], end + around)].tolist()
        common = common_subsequence(passage, item.words) / len(item.words)
        answer = len(item.answer.intersection(passage)) / len(item.answer) if item.answer else None
        if common >= min_lcs and (answer is None or answer >= min_answer):
            key = int(text), item.item_id
            best[key] = max(best.get(key, (0.0, 0.0, None)), (near, common, answer), key=lambda m: (m[1], m[0]))
    return best


def _spaces(documents: DataFrame, benchmark: DataFrame) -> Iterator[Space]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where(r"text rlike '[^ \\t\\n\\x0B\\f\\r]' and item_id is not null") \
        .select(F.col("item_id").cast("long"), "text", answer).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    for part in range(passes):
        yield fit_space(documents, sorted(map(tuple, items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()), key=lambda i: i[:2]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.5, min_lcs: float = 0.7,
               min_answer: float = 0.6) -> DataFrame:
    """Every document and benchmark item of which it holds most words in order.

    ``benchmark`` has ``item_id``, ``text`` and, if there are any, ``answer``.
    Returns ``doc_id``, ``item_id``, the window's latent ``cosine``,
    ``lcs_share`` (the item's share in the longest common subsequence) and
    ``answer_share``, which is null for items without an answer.

    Null and empty texts and items match nothing.  Repeated documents are
    listed once for each row, a null ``doc_id`` as null.
    """
    found = documents.sparkSession.createDataFrame([], LEAKS)
    for space in _spaces(documents, benchmark):
        def run(batches, space=space):
            for batch in batches:
                for rows in slices(batch, max_bytes=_SLICE):
                    best = _leaks(space, rows.column("text"), cosine, min_lcs, min_answer)
                    doc_ids = rows.column("doc_id").to_pylist()
                    columns = [(doc_ids[text], item, *match) for (text, item), match in best.items()]
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                    columns = zip(*columns, strict=True) if columns else [[]] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                     names=["doc_id", "item_id", "cosine", "lcs_share", "answer_share"])
        found = found.union(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, LEAKS))
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.5, min_lcs: float = 0.7,
                 min_answer: float = 0.6) -> DataFrame:
    """``documents`` without the rows for which ``find_leaks`` would list an item."""
    for space in _spaces(documents, benchmark):
        def run(batches, space=space):
            for batch in batches:
                for rows in slices(batch, max_bytes=_SLICE):
                    keep = np.ones(rows.num_rows, bool)
                    keep[[text for text, _ in _leaks(space, rows.column("text"), cosine, min_lcs, min_answer)]] = False
                    yield rows.filter(pa.array(keep))
        documents = documents.mapInArrow(run, documents.schema)
    return documents
