"""Toxic texts by compression distance: two zstandard dictionaries, one per label.

One dictionary is trained on what toxic documents say and ordinary ones don't,
the other on ordinary text.  A window of text that compresses much better with
the first is likely toxic.  Abuse is often a single word in a long harmless
text, so a window is one word with the blanks around it, and a document is
judged by its most telling window.  Words of three letters or fewer save too
few bytes to be told from chance.

Threats and insults can also be made of ordinary words.  Where single words
leave toxic documents of the sample unexplained, a second pair of dictionaries
is trained on passages of a few words, and windows of that length are compared
with them.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from apuracao.llm.labelled import labelled_sample
from apuracao.llm.words import slices, text_bytes
from apuracao.operators.reuse import reused

# Both dictionaries end in these bytes, and every window stands between them:
# the compressor only looks for matches in inputs longer than one word.
_BEFORE, _AFTER = bytes(range(0xC0, 0xD0)), bytes(range(0xE0, 0xF0))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Ordinary words that train the second dictionary, and its size in bytes.
_ORDINARY_WORDS, _ORDINARY_BYTES, _TOXIC_BYTES = 20_000, 1 << 15, 1 << 14
# Windows whose lengths a Python worker remembers: some 100 bytes each.
_KNOWN_WINDOWS = 500_000
# Words in a longer window, and how many toxic documents it takes to learn from such windows.
_PASSAGE, _LEAST_TOXIC = 4, 20
Pairs = frozenset[tuple[bytes, bytes]]
# Range of length differences, in bytes, that are told apart.
_LEAST, _MOST = -8, 24


class Model(NamedTuple):
    """Contents of both dictionaries, and the score for each difference from ``_LEAST`` on.

    ``passages`` is the model for longer windows, if there is one; it judges
    the texts which single words don't show to be toxic.  ``starts`` has the
    first two words of its toxic passages: other windows save too little.
    """

    toxic: bytes
    ordinary: bytes
    scores: np.ndarray
    starts: Pairs | None = None
    passages: Model | None = None


def _window(word: bytes) -> bytes:
    return b" " + word + b" "


def _dictionary(words: list[tuple[bytes, int]], size: int) -> bytes:
    """Trains a dictionary on words, each as often as it is used; adds those that the trainer left out."""
    samples = [_window(word) for word, uses in words for _ in range(min(uses, 30))]
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on
        trained = b""
    missing = [_window(word) for word, _ in words if _window(word) not in trained]
    # The last bytes of a dictionary are the cheapest to refer to: often used words go there.
    return trained + b"".join(missing[:size // 8][::-1])


class Distance:
    """Bytes that the toxic dictionary saves on a window over the ordinary one.

    Windows are single words, or with ``starts`` the passages that begin like that.
    """

    def __init__(self, toxic: bytes, ordinary: bytes, starts: Pairs | None = None):
        self.starts = starts
        self.compress = [zstandard.ZstdCompressor(
            level=3, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(content + _AFTER + _BEFORE, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        ).compress for content in (toxic, ordinary)]
        self.known: dict[bytes, int] = {}

    def __call__(self, word: bytes) -> int:
        saved = self.known.get(word)
        if saved is None:
            window = _BEFORE + _window(word) + _AFTER
            toxic, ordinary = (len(compress(window)) for compress in self.compress)
            saved = min(max(ordinary - toxic, _LEAST), _MOST)
            if len(self.known) < _KNOWN_WINDOWS:
                self.known[word] = saved
        return saved

    def windows(self, text: bytes) -> set[bytes]:
        words = text.split()
        if self.starts is None:
            return set(words)
        return {b" ".join(words[k:k + _PASSAGE]) for k, pair in enumerate(zip(words, words[1:], strict=False)) if pair in self.starts}

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The largest saving in each text; the least possible for a text without words."""
        data, offsets = text_bytes(texts)
        data = data.tobytes().translate(_LOWER)
        return np.array([max(map(self, self.windows(data[a:b])), default=_LEAST)
                         for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)


@cache
def _distance(toxic: bytes, ordinary: bytes, starts: Pairs | None = None) -> Distance:
    return Distance(toxic, ordinary, starts)


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    scores = model.scores[_distance(model.toxic, model.ordinary).of_texts(texts) - _LEAST]
    if model.passages is not None:
        longer, unclear = model.passages, np.flatnonzero(scores < 0.5)
        savings = _distance(longer.toxic, longer.ordinary, longer.starts).of_texts(texts.take(pa.array(unclear)))
        scores[unclear] = longer.scores[savings - _LEAST]
    return scores


def rising_rates(savings: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of label 1 for each saving, smoothed by the overall share and never falling (isotonic regression)."""
    size = _MOST - _LEAST + 1
    total = np.bincount(savings - _LEAST, weights, size)
    toxic = np.bincount(savings - _LEAST, weights * labels, size)
    prior = toxic.sum() / total.sum() if total.sum() else 0.0
    blocks: list[list[float]] = []
    for hit, count in zip(toxic + 0.1 * prior, total + 0.1, strict=True):
        blocks.append([hit, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(width), hit / count) for hit, count, width in blocks])


def _lower_words() -> Column:
    return F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[ \t\n\x0B\f\r]+")


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000) -> Model:
    """Trains both dictionaries and the thresholds on at most ``per_class`` documents of each label.

    A word belongs to toxic text if toxic documents use it after many different
    words and ordinary documents hardly ever; copies of one document repeat its
    words after the same ones, and so don't make them telling.
    """
    sample = reused(labelled_sample(documents, labels, label, per_class))
    uses = reused(sample.select("label", _lower_words().alias("words"))
                  .select("label", F.explode(F.expr("transform(words, (w, i) -> struct(w, get(words, i - 1) as before))")).alias("use"))
                  .select("label", "use.w", "use.before").distinct().where("w <> ''")
                  .groupBy("w").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    least = max(3, sample.where("label = 1").count() // 100)
    telling = uses.where(f"toxic >= {least} and ordinary * 20 <= toxic").orderBy(F.desc("toxic"), "w") \
        .select("w", "toxic").limit(_TOXIC_BYTES // 8).collect()
    common = uses.where("ordinary > 0").orderBy(F.desc("ordinary"), "w").select("w", "ordinary").limit(_ORDINARY_WORDS).collect()
    toxic = _dictionary([(w.encode(), n) for w, n in telling], _TOXIC_BYTES)
    ordinary = _dictionary([(w.encode(), n) for w, n in common], _ORDINARY_BYTES)

    model = Model(toxic, ordinary, _calibrated(sample, toxic, ordinary))
    return model._replace(passages=_fit_passages(reused(score_toxicity(sample, model).where("score < 0.5"))))


def _calibrated(sample: DataFrame, toxic: bytes, ordinary: bytes, starts: Pairs | None = None) -> np.ndarray:
    """The share of toxic texts in the sample for each length difference."""
    def run(batches):
        for batch in batches:
            for rows in slices(batch):
                savings = pa.array(_distance(toxic, ordinary, starts).of_texts(rows.column("text")))
                yield pa.RecordBatch.from_arrays([savings, rows.column("label"), rows.column("weight")],
                                                 names=["saving", "label", "weight"])
    found = np.array(sample.mapInArrow(run, "saving long, label int, weight double")
                     .groupBy("saving", "label").agg(F.sum("weight")).collect()).reshape(-1, 3)
    return rising_rates(found[:, 0].astype(int), found[:, 1], found[:, 2])


def _fit_passages(unclear: DataFrame) -> Model | None:
    """Learns toxic passages from one half of the documents, and the thresholds from the other.

    Equal texts fall into the same half, so no text is judged by a dictionary
    that was trained on it.  None if too few of the documents are toxic, or if
    they have no passages in common that ordinary ones lack.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    texts = unclear.where(half == 0).select("text", "label").distinct()
    count = texts.where("label = 1").count()
    if count < _LEAST_TOXIC:
        return None
    uses = reused(texts.select("text", "label", F.filter(_lower_words(), lambda w: w != "").alias("words"))
                  .where(f"size(words) >= {_PASSAGE}")
                  .select("text", "label", F.explode(F.array_distinct(F.expr(
                      f"transform(sequence(1, size(words) - {_PASSAGE - 1}), i -> array_join(slice(words, i, {_PASSAGE}), ' '))"))).alias("w"))
                  .groupBy("w").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    telling = uses.where(f"toxic >= {max(3, count // 100)} and ordinary * 20 <= toxic").orderBy(F.desc("toxic"), "w") \
        .select("w", "toxic").limit(_TOXIC_BYTES // 16).collect()
    if not telling:
        return None
    common = uses.where("ordinary > 0").orderBy(F.desc("ordinary"), "w").select("w", "ordinary").limit(_ORDINARY_WORDS // 4).collect()
    toxic = _dictionary([(w.encode(), n) for w, n in telling], _TOXIC_BYTES)
    ordinary = _dictionary([(w.encode(), n) for w, n in common], _ORDINARY_BYTES)
    starts = frozenset(tuple(w.encode().split()[:2]) for w, _ in telling)
    return Model(toxic, ordinary, _calibrated(unclear.where(half == 1), toxic, ordinary, starts), starts)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column ``score``, the probability that a text is toxic.

    Reads all of ``text`` and no other column; a null text counts as empty, and
    texts without words get the lowest score.  A column named ``score`` is
    replaced.
    """
    kept = documents.drop("score")

    def run(batches):
        for batch in batches:
            for rows in slices(batch):
                yield rows.append_column("score", pa.array(_scores(model, rows.column("text"))))
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
