"""Text quality from attention over passages, learnt from labels of whole documents.

Every text is a bag of passages.  A small network encodes each passage, weighs
it with gated attention and scores the weighted mean.  A document's label
teaches both which passages matter and what they say about its quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from apuracao.llm.labelled import labelled_sample
from apuracao.llm.words import hash_words, mix, slices

PASSAGE_WORDS = 48
_ENCODED, _GATES = 16, 8
_SLICE = 1 << 20

# Kinds of bytes, as their share of a passage describes it.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",;:",
          b"!?", b"|", b"#$%&*@^~", b"'\"()-/", bytes(range(0x80, 0x100))]
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _kind, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _kind


class Model(NamedTuple):
    """Scaling of the features, the network's weights, and the score of texts without words."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    without_words: float


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``PASSAGE_WORDS`` words, and each text's number of passages."""
    words = hash_words(texts)
    lengths = np.diff(words.first)
    bags = -(-lengths // PASSAGE_WORDS)
    total = int(bags.sum())
    if not total:
        return np.zeros((0, len(_KINDS) + 6), np.float32), bags
    within = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], lengths)
    begins = np.flatnonzero(within % PASSAGE_WORDS == 0)
    counts = np.diff(np.append(begins, len(within)))
    of = np.repeat(np.arange(total), counts)

    bounds = words.starts[begins]
    text_ends = np.repeat(words.offsets[1:], bags)
    ends = np.minimum(np.append(bounds[1:], len(words.data)), text_ends)
    sizes = ends - bounds
    chosen = np.concatenate([words.data[a:b] for a, b in zip(bounds, ends, strict=True)])
    kinds = np.bincount(np.repeat(np.arange(total) * (len(_KINDS) + 1), sizes) + _KIND_OF[chosen],
                        minlength=total * (len(_KINDS) + 1)).reshape(total, -1)

    same = np.concatenate(([False], (words.hashes[1:] == words.hashes[:-1]) & (within[1:] > 0)))
    keyed = mix(words.hashes + np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64))
    seen = np.ones(len(keyed), bool)
    seen[np.unique(keyed, return_index=True)[1]] = False
    letters = (words.ends - words.starts).astype(np.float64)
    mean = np.bincount(of, letters) / counts
    spread = np.sqrt(np.maximum(0, np.bincount(of, letters ** 2) / counts - mean ** 2))
    return np.column_stack((
        np.sqrt(kinds / sizes[:, None]), np.bincount(of, same) / counts, np.bincount(of, seen) / counts,
        np.log(mean), np.log1p(spread), np.log(counts))).astype(np.float32), bags


def _forward(model: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray, of: np.ndarray) -> dict[str, np.ndarray]:
    encoded = np.tanh(rows @ model["encode"] + model["encode_bias"])
    content, gate = np.tanh(encoded @ model["content"]), 1 / (1 + np.exp(-encoded @ model["gate"]))
    told = (content * gate) @ model["attend"]
    told = np.exp(told - np.maximum.reduceat(told, starts)[of])
    attention = told / np.add.reduceat(told, starts)[of]
    bags = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = 1 / (1 + np.exp(-np.clip(bags @ model["score"] + model["score_bias"], -30, 30)))
    return {"encoded": encoded, "content": content, "gate": gate, "attention": attention, "bags": bags, "scores": scores}


def _gradients(model, rows, starts, of, labels, weights) -> dict[str, np.ndarray]:
    x = _forward(model, rows, starts, of)
    off = weights * (x["scores"] - labels)
    by_bag = (off[:, None] * model["score"])[of]
    pull = (by_bag * x["encoded"]).sum(axis=1)
    pull = x["attention"] * (pull - np.add.reduceat(x["attention"] * pull, starts)[of])
    both = pull[:, None] * model["attend"]
    content = both * x["gate"] * (1 - x["content"] ** 2)
    gate = both * x["content"] * x["gate"] * (1 - x["gate"])
    encoded = x["attention"][:, None] * by_bag + content @ model["content"].T + gate @ model["gate"].T
    encoded *= 1 - x["encoded"] ** 2
    return {"encode": rows.T @ encoded, "encode_bias": encoded.sum(axis=0), "content": x["encoded"].T @ content,
            "gate": x["encoded"].T @ gate, "attend": (x["content"] * x["gate"]).T @ pull,
            "score": x["bags"].T @ off, "score_bias": off.sum(keepdims=True)}


def _bags(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)


def train(rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 400) -> Model:
    """Fits the network to bags of passages (``sizes`` rows each) by gradient descent with Adam."""
    without_words = float(np.average(labels, weights=weights)) if len(labels) else 0.5
    full = sizes > 0
    sizes, labels, weights = sizes[full], labels[full], weights[full] / max(weights[full].sum(), 1e-12)
    centre, scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-3) if len(rows) else (np.zeros(1), np.ones(1))
    rows = (rows - centre) / scale
    random = np.random.default_rng(3)
    shapes = {"encode": (rows.shape[1], _ENCODED), "encode_bias": (_ENCODED,), "content": (_ENCODED, _GATES),
              "gate": (_ENCODED, _GATES), "attend": (_GATES,), "score": (_ENCODED,), "score_bias": (1,)}
    model = {name: random.normal(0, 1 / np.sqrt(shape[0]), shape) * ("bias" not in name) for name, shape in shapes.items()}
    model["score_bias"] += np.log((without_words + 1e-3) / (1 - without_words + 1e-3))
    if len(sizes):
        starts, of = _bags(sizes)
        mean, square = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
        for step in range(1, steps + 1):
            for name, slope in _gradients(model, rows, starts, of, labels, weights).items():
                slope = slope + 1e-4 * model[name]
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                model[name] -= 0.02 * (mean[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return Model(centre, scale, model, without_words)


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1; a text without words gets the mean label of the training documents."""
    rows, sizes = passage_features(texts)
    scores = np.full(len(sizes), model.without_words)
    if len(rows):
        full = sizes > 0
        scores[full] = _forward(model.weights, (rows - model.centre) / model.scale, *_bags(sizes[full]))["scores"]
    return scores


def _described(batches):
    for batch in batches:
        for rows in slices(batch, max_bytes=_SLICE):
            features, sizes = passage_features(rows.column("text"))
            parts = np.split(features, np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), rows.column("weight"), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["label", "weight", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000) -> Model:
    """Learns from at most ``per_class`` documents of each label, whole texts, see ``labelled_sample``."""
    sample = labelled_sample(documents, labels, label, per_class) \
        .mapInArrow(_described, "label int, weight double, features binary").collect()
    sample.sort(key=lambda row: bytes(row["features"]))
    width = len(_KINDS) + 6
    parts = [np.frombuffer(row["features"], np.float32).reshape(-1, width) for row in sample]
    return train(np.concatenate([np.zeros((0, width)), *parts]), np.array([len(p) for p in parts], np.int64),
                 np.array([row["label"] for row in sample], float), np.array([row["weight"] for row in sample]))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, higher for better texts.

    Reads ``text`` alone; a null text counts as empty.  A column named
    ``score`` is replaced.
    """
    kept = documents.drop("score")

    def run(batches):
        for batch in batches:
            for rows in slices(batch, max_bytes=_SLICE):
                yield rows.append_column("score", pa.array(score_texts(model, rows.column("text"))))
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
