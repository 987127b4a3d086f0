"""Token ids of documents as flat binary files that training jobs map into memory.

A set of files holds all documents in ascending ``doc_id`` order.  Each file
pair covers one range of documents:

* ``*.ids``: the token ids, little-endian unsigned integers without a header,
  2 bytes each if the vocabulary has at most 65,536 entries, else 4;
* ``*.docs``: two rows of little-endian signed 64-bit integers: the documents'
  ids, and where each document begins in the ``.ids`` file, counted in tokens.

Every task writes its own pair and reports the number of its tokens; the sum
over the ranges before it is the file's base.  A task that runs again writes
new names, and only files named in the returned list count.
"""

from __future__ import annotations

import json
import os
import posixpath
import string
import uuid
import zlib
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apuracao.llm.words import slices, text_bytes
from apuracao.operators.reuse import reused

FILES = "part int, ids_file string, docs_file string, width int, n_docs long, n_tokens long"
# Stands for a null doc_id in a .docs file.
NO_ID = np.iinfo(np.int64).min
# Distinct words whose ids a Python worker keeps: some 170 bytes each.
KNOWN_WORDS = 1_000_000
# First bytes of combining marks, which may only compose with one case of a letter.
_MARKS = (b"\xcc", b"\xcd")
_PUNCTUATION = string.punctuation.encode()


class Encoder:
    """Encodes texts word by word and remembers each word's ids.

    Right only for tokenizers that drop white space and never join what it
    separates; ``whole_texts`` encodes each text in one piece instead.
    """

    def __init__(self, spec: str, end_id: int, whole_texts: bool, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        self.tokenizer = Tokenizer.from_str(spec)
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = np.array([end_id], f"<u{self.width}").tobytes()
        self.whole_texts, self.known_words = whole_texts, known_words
        self.known: dict[bytes, bytes] = {}
        self.lowers = '"type": "Lowercase"' in spec
        self.cased = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts = self._cuts_punctuation()

    def _cuts_punctuation(self) -> bool:
        """Whether the tokenizer encodes any punctuation behind a letter as if it stood alone."""
        split = self.tokenizer.pre_tokenizer
        return split is not None and all(
            [piece for piece, _ in split.pre_tokenize_str(f"a{a}{b}")][0] == "a"
            for a in string.punctuation for b in ("", *string.punctuation))

    def _words(self, text: bytes) -> list[bytes]:
        """Words of a text, in lower case (ASCII) where the tokenizer makes no difference."""
        lower = text.lower()
        same = self.lowers and not any(part in lower for part in (*_MARKS, *self.cased))
        return (lower if same else text).split()

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        found = [e.ids for e in found]
        ids = np.fromiter(chain.from_iterable(found), f"<u{self.width}").tobytes()
        return [ids[a:b] for a, b in pairwise(accumulate((len(f) * self.width for f in found), initial=0))]

    def _new_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words not known yet; those that differ only in their last punctuation share the work."""
        known, stems = self.known, {}
        for word in words if self.cuts else ():
            stem = word.rstrip(_PUNCTUATION)
            if len(stem) < len(word) and stem[-1:].isalpha() and not any(t in word.lower() for t in self.cased):
                stems[word] = stem
        parts = {*words}.difference(stems).union(stems.values(), (w[len(s):] for w, s in stems.items()))
        parts = [part for part in parts if part not in known]
        fresh = dict(zip(parts, self._ids(parts), strict=True))
        for word, stem in stems.items():
            fresh[word] = b"".join(known[p] if p in known else fresh[p] for p in (stem, word[len(stem):]))
        return fresh

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, each with the end id behind it."""
        data, offsets = text_bytes(texts)
        data = data.tobytes()
        texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        if self.whole_texts:
            return [ids + self.end for ids in self._ids(texts)]
        split = [self._words(t) for t in texts]
        known = self.known
        new = [word for word in set().union(*split) if word not in known]
        fresh = self._new_ids(new)
        if len(known) + len(fresh) <= self.known_words:
            known.update(fresh)
            look = known.__getitem__
        else:
            def look(word):
                return known[word] if word in known else fresh[word]
        return [b"".join(map(look, words)) + self.end for words in split]


@cache
def _encoder(spec: str, end_id: int, whole_texts: bool, known_words: int) -> Encoder:
    return Encoder(spec, end_id, whole_texts, known_words)


def _writer(folder: str, spec: str, end_id: int, whole_texts: bool, known_words: int):
    def run(batches):
        encoder = _encoder(spec, end_id, whole_texts, known_words)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        lengths, doc_ids = [], []
        ids_path, docs_path = (posixpath.join(path, f"{name}.{kind}") for kind in ("ids", "docs"))
        with store.open_output_stream(ids_path) as out:
            for batch in batches:
                for rows in slices(batch):
                    encoded = encoder.encode(rows.column("text"))
                    out.write(b"".join(encoded))
                    lengths.append(np.array([len(e) for e in encoded], np.int64) // encoder.width)
                    doc_ids.append(np.asarray(rows.column("doc_id").fill_null(int(NO_ID))))
        if not lengths:
            store.delete_file(ids_path)
            return
        lengths = np.concatenate(lengths)
        begins = np.cumsum(lengths) - lengths
        with store.open_output_stream(docs_path) as out:
            out.write(np.concatenate((*doc_ids, begins)).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "ids_file": f"{folder}/{name}.ids", "docs_file": f"{folder}/{name}.docs",
            "width": encoder.width, "n_docs": len(lengths), "n_tokens": int(lengths.sum())}],
            schema=pa.schema([("part", pa.int32()), ("ids_file", pa.string()), ("docs_file", pa.string()),
                              ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      whole_texts: bool = False, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Writes ``documents`` (``doc_id``, ``text``) to ``folder`` and lists the files in order.

    ``folder`` is a URI, such as ``hdfs://...``, ``s3://...`` or ``file:///...``,
    that every executor can write to.  The returned list has one row per file
    pair, with ``base``, the number of tokens in all earlier files.

    ``known_words`` bounds the words that a worker remembers between tasks:
    fewer take less memory and more time.

    Null and empty texts hold the end id alone.  Rows with a null ``doc_id``
    come first.  Rows that share a ``doc_id`` are all written, ordered by their
    text.  An empty table writes nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.dumps(json.load(file))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    files = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(_writer(folder, spec, end_id, whole_texts, known_words), FILES)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return reused(files).withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(uri: str) -> pa.Buffer:
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def _reader(batches):
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, begins = np.frombuffer(_open(row["docs_file"]), "<i8").reshape(2, -1)
            ids = np.frombuffer(_open(row["ids_file"]), f"<u{row['width']}") if row["n_tokens"] else None
            ends = np.append(begins[1:], row["n_tokens"])
            for at in range(0, len(begins), 4096):
                part = slice(at, at + 4096)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins[part], ends[part], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[part], mask=doc_ids[part] == NO_ID), pa.array(begins[part] + row["base"]),
                     pa.array(ends[part] - begins[part]), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads listed files back: each document's place, length and checksum of its ids.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    taken over the ids as little-endian unsigned 32-bit integers.
    """
    files = reused(files)
    return files.repartition(max(1, files.count())).mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids_crc32 long")
