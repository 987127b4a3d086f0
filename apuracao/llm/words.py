"""Words of Arrow text columns as 64-bit hashes, computed on whole byte arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.  The
functions work on one Arrow batch at a time and never build Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# All ASCII characters but digits and letters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20220610).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
# Bytes hashed at a time, and bytes of text that one slice of a batch holds
# unless a single text is longer.
_WINDOW = 1 << 18
SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text begins (and the last ends); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: pa.Array, between: np.ndarray = _BLANK) -> Words:
    """Hashes every word of every text; words never span two texts.

    ``between`` tells for each byte value whether it lies between words.
    """
    data, offsets = text_bytes(texts)
    blank = between[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    inside = ~blank
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | begins[:-1]))
    ends = np.flatnonzero(before & (blank | begins[:-1]))
    if len(ends) < len(starts):
        ends = np.append(ends, len(data))
    hashes = np.empty(len(starts), np.uint64)
    at, powers, inverses = 0, _powers(_BASE, _WINDOW), _powers(_BASE_INVERSE, _WINDOW)
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + _WINDOW, side="right")))
        high = ends[upto - 1]
        if high - low > len(powers):
            powers, inverses = _powers(_BASE, high - low), _powers(_BASE_INVERSE, high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * powers[:high - low], out=sums[1:])
        begin = starts[at:upto] - low
        hashes[at:upto] = (sums[ends[at:upto] - low] - sums[begin]) * inverses[begin]
        at = upto
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``max_bytes`` of text; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    factors = _powers(np.uint64(0xD6E8FEB86659FD93), size + 1)[1:]
    hashes, first = words.hashes, words.first
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin:end - size + 1])
        elif end > begin:
            short = (hashes[begin:end] * factors[:end - begin]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - begin)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
