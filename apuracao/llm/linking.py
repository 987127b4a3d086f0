"""Groups of similar shingle sets, given the signatures under which similar sets meet.

Equal sets form one class.  Each signature has a hub, and each class is compared
with the hub that it meets most often, so ``n`` near copies cost ``n``
comparisons, not ``n * n``.  Where that leaves the classes of a signature in
several components, other hubs are tried; what then is still apart is compared
pair by pair.  So no link is lost that joins two components.

Sketches of the sets rule most pairs out, and finer profiles those of large sets.
For the rest, each hub's text is sent to the texts that it is compared with, in
blocks, so that neither a common signature nor a popular hub fills one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apuracao.llm.components import connected_components
from apuracao.llm.shared import Scratch
from apuracao.llm.words import hash_words, mix, shingle_sets, slices
from apuracao.operators.lookup import sized_broadcast

# Texts that one copy of a hub's text is compared with.
BLOCK_TEXTS = 256
# How often each class is compared with one hub before the rest is compared pair by pair.
HUB_ROUNDS = 2
# Columns of 64 bits with the parity of a set's feature counts in 512 cells.
# Each feature that two sets don't share flips one bit at most.
PARITY = [f"parity{k}" for k in range(8)]
# Two sets of so many features or more can differ in most of these cells and still be similar.
PROFILED_FEATURES = 512
# The least of a class's signatures with each remainder.
LEAST = [f"least{k}" for k in range(8)]


def class_of(features: np.ndarray) -> np.uint64:
    """One number for a set: equal sets, and only those, share it (but for 64-bit collisions)."""
    return mix(np.array([mix(features).sum(dtype=np.uint64) + np.uint64(len(features))], np.uint64))[0]


def parity_of(features: np.ndarray) -> np.ndarray:
    """The set's values in the columns ``PARITY``."""
    counts = np.bincount((features >> np.uint64(55)).astype(np.int64), minlength=64 * len(PARITY))
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def parity_allows(percent: int) -> str:
    """SQL condition that every pair of similar enough sets ``p`` and ``q`` meets."""
    flipped = " + ".join(f"bit_count(p.{c} ^ q.{c})" for c in PARITY)
    return f"({flipped}) * {100 + percent} <= (p.n_shingles + q.n_shingles) * {100 - percent} " \
           f"and least(p.n_shingles, q.n_shingles) * 100 >= greatest(p.n_shingles, q.n_shingles) * {percent}"


def profile_of(features: np.ndarray) -> bytes | None:
    """How many features of a large set lie in each of 2 ** k cells, two to four on average; None for small sets."""
    if len(features) < PROFILED_FEATURES:
        return None
    bits = len(features).bit_length() - 2
    counts = np.bincount((features >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def profiles_allow(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sets with these profiles can be similar: their counts differ by no more than the sets do."""
    few, many = sorted((np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b)), key=len)
    many = many.reshape(len(few), -1).sum(axis=1)
    return np.abs(few - many).sum() * (100 + percent) <= (few.sum() + many.sum()) * (100 - percent)


def _compare(size: int, percent: int):
    """Similar pairs among rows sorted by hub and block, where each block starts with the hub's own text."""
    def run(batches):
        place = hub_set = None
        for batch in batches:
            for rows in slices(batch):
                found = []
                sets = shingle_sets(hash_words(rows.column("text")), size)
                names = (rows.column(c).to_pylist() for c in ("class", "hub", "block"))
                for own, hub, block, features in zip(*names, sets, strict=True):
                    if class_of(features).view(np.int64) != own:
                        continue  # another text with the same doc_id
                    if own == hub:
                        place, hub_set = (hub, block), features
                    elif place == (hub, block):
                        both = len(np.intersect1d(features, hub_set, assume_unique=True))
                        if 100 * both >= percent * (len(features) + len(hub_set) - both):
                            found.append((own, hub))
                a, b = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return run


def confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Those of ``pairs`` whose whole shingle sets are similar enough, as ``(a, b)``.

    ``pairs`` has the classes ``class`` and ``hub`` and a document of each,
    ``doc_id`` and ``hub_id``.
    """
    blocks = scratch.written(pairs.groupBy("hub", "hub_id").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks")))
    members = pairs.join(blocks.select("hub", "blocks"), "hub") \
        .select("doc_id", "class", "hub", F.pmod(F.xxhash64("class"), "blocks").alias("block"))
    hubs = blocks.select(F.col("hub_id").alias("doc_id"), F.col("hub").alias("class"), "hub",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    asked = scratch.written(members.union(hubs))
    return scratch.written(documents.join(sized_broadcast(asked), "doc_id")
                           .repartition("hub", "block").sortWithinPartitions("hub", "block", F.expr("class <> hub"))
                           .select("class", "hub", "block", "text")
                           .mapInArrow(_compare(size, percent), "a long, b long").distinct())


def _with_sketches(pairs: DataFrame, sets: DataFrame, may_be_similar: str) -> DataFrame:
    """Pairs ``(class, hub)`` that their sketches don't rule out, with a document of each."""
    return pairs.join(sets.alias("p"), F.expr("class = p.of")).join(sets.alias("q"), F.expr("hub = q.of")) \
        .where(may_be_similar).selectExpr("class", "hub", "p.leader as doc_id", "q.leader as hub_id")


def _without_unlike(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of classes but for those that the profiles of both rule out."""
    columns = pairs.columns

    def run(batches):
        for batch in batches:
            both = zip(batch.column("p").to_pylist(), batch.column("q").to_pylist(), strict=True)
            allowed = [p is None or q is None or bool(profiles_allow(p, q, percent)) for p, q in both]
            yield batch.select(columns).filter(pa.array(allowed, pa.bool_()))
    return pairs.join(profiles.toDF("class", "p"), "class", "left").join(profiles.toDF("hub", "q"), "hub", "left") \
        .select(*columns, "p", "q").mapInArrow(run, pairs.schema)


def _meeting(batches):
    """Distinct rows of those signatures that at least two classes have.

    The rows come sorted by signature and class.  Only the last one is kept
    between batches, so a common signature needs no more memory than others.
    """
    last, waiting = None, False  # the last row, and whether it is still held back
    for batch in batches:
        if not batch.num_rows:
            continue
        sign, of = (np.asarray(batch.column(c)) for c in ("signature", "class"))
        if last is not None:
            sign, of = np.append(last[0], sign), np.append(last[1], of)
        new = np.append(True, (sign[1:] != sign[:-1]) | (of[1:] != of[:-1]))
        sign, of = sign[new], of[new]
        if last is not None and len(sign) == 1:
            continue  # the last row again
        again = sign[1:] == sign[:-1]
        keep = np.append(again, False) | np.append(False, again)
        if last is not None and not waiting:
            keep[0] = False
        waiting, last = not keep[-1], (sign[-1], of[-1])
        yield pa.RecordBatch.from_arrays([pa.array(sign[keep]), pa.array(of[keep])], names=["signature", "class"])


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of those signatures whose classes are still in several components."""
    found = members.select("signature", "class").join(components.withColumnRenamed("node", "class"), "class", "left") \
        .select("signature", "class", F.coalesce("component", "class").alias("component"))
    mixed = found.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("signature")
    return found.join(mixed, "signature")


def _hub_pairs(apart: DataFrame, turn: int) -> DataFrame:
    """Each class with one hub of another component: the one with which it has the most signatures in common.

    At first, the hub of a signature is its class with the most signatures in
    all.  Later turns draw the hubs anew, so that no class meets the same one again.
    """
    if turn == 0:
        ranked = apart.join(apart.groupBy("class").agg(F.count(F.lit(1)).alias("rank")), "class")
    else:
        ranked = apart.withColumn("rank", F.xxhash64("class", F.lit(turn)))
    hubs = ranked.groupBy("signature").agg(F.max(F.struct("rank", "class", "component")).alias("top"))
    common = apart.join(hubs, "signature").where("component <> top.component") \
        .groupBy("class", F.col("top.class").alias("hub")).agg(F.count(F.lit(1)).alias("common"))
    return common.groupBy("class").agg(F.max_by("hub", F.struct("common", "hub")).alias("hub"))


def group_classes(members: DataFrame, sets: DataFrame, profiles: DataFrame, documents: DataFrame,
                  may_be_similar: str, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Components of the classes that links connect: ``(node, component)``, without classes that have no link.

    ``members`` has ``signature`` and ``class``; rows may repeat.  ``sets`` has one row per
    class: ``of`` (the class), ``leader`` (a document that holds it),
    ``n_shingles`` and the columns that ``may_be_similar``, an SQL condition on
    two of its rows ``p`` and ``q``, reads.  ``profiles`` has ``class`` and
    ``profile``; rows may repeat, and small sets have null.  ``documents`` has ``doc_id``
    and ``text``.  All tables, the result too, are written to ``scratch``.
    """
    profiles = scratch.written(profiles.where("profile is not null").dropDuplicates(["class"]))
    components = members.sparkSession.range(0).selectExpr("id as node", "id as component")
    apart = scratch.written(members.repartition("signature").sortWithinPartitions("signature", "class")
                            .mapInArrow(_meeting, "signature long, class long")
                            .withColumn("component", F.col("class")))
    for turn in range(HUB_ROUNDS):
        if turn:
            apart = scratch.written(_apart(apart, components))
        if apart.isEmpty():
            return components
        tried = _with_sketches(_hub_pairs(apart, turn), sets, may_be_similar)
        tried = scratch.written(_without_unlike(tried, profiles, percent))
        # Known components stand for the links that made them.
        links = components.union(confirmed(tried, documents, size, percent, scratch)).toDF("a", "b")
        components = connected_components(links, scratch)

    # What is left is compared pair by pair.  Most pairs that have several
    # signatures in common agree on one of the least ones, and meet only there.
    left = scratch.written(_apart(apart, components))
    least = left.groupBy("class").agg(*[
        F.min(F.when(F.pmod("signature", F.lit(len(LEAST))) == k, F.col("signature"))).alias(c) for k, c in enumerate(LEAST)])
    rest = scratch.written(left.join(least, "class").join(sets, F.expr("class = of")).drop("of"))
    common = ", ".join(f"if(p.{c} = q.{c}, p.{c}, null)" for c in LEAST)
    pairs = rest.alias("p").join(rest.alias("q"), F.expr(
        f"p.signature = q.signature and p.class < q.class and p.component <> q.component "
        f"and {may_be_similar} and coalesce({common}, p.signature) = p.signature")) \
        .selectExpr("p.class as class", "q.class as hub", "p.leader as doc_id", "q.leader as hub_id").distinct()
    pairs = scratch.written(_without_unlike(pairs, profiles, percent))
    more = components.limit(0) if pairs.isEmpty() else confirmed(pairs, documents, size, percent, scratch)
    return components if more.isEmpty() else connected_components(components.union(more).toDF("a", "b"), scratch)


def with_components(rows: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``n_shingles``, ``class``) with ``component_id``, the smallest doc_id of their group."""
    grouped = components.join(sets.select("of", "leader"), F.expr("node = of"))
    lowest = grouped.groupBy("component").agg(F.min("leader").alias("component_id"))
    # Only classes with links need a lookup; all others lead themselves.
    found = sets.select("of", "leader").join(grouped.join(lowest, "component").select("node", "component_id"),
                                             F.expr("of = node"), "left") \
        .select(F.col("of").alias("class"), F.coalesce("component_id", "leader").alias("component_id"))
    return rows.join(found, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(),
                                       F.coalesce("component_id", "doc_id")).alias("component_id"))
