"""Texts that share nearly all their word shingles, by a grouped prefix join.

A text is the set of its distinct shingles.  Every set is read in one order,
rarest shingles first, and two sets that are similar enough share some shingles
among the first few of each: their prefixes.  So only prefixes are joined.

1. Frequencies: each task counts the shingles of its texts, and the counts are added
   up by slices of the hash range.  The most frequent shingles, a bounded
   number, are told to all tasks.  They only set the order, never the result.
2. Equal sets become one node, and nodes with the same size and prefix one group.
3. Group pairs must share enough of their prefixes, and the parity bits in which
   they differ must not exceed the differences allowed.  The pairs left are expanded to their
   nodes, which pass the same test one by one, and are verified on the whole sets.

The join runs twice.  First every prefix shingle links its groups to one of
them only, which joins large groups of copies at a cost in proportion to their
size.  Then all pairs that are not yet in one component are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import pack_numbers, stored, table, tidy, unpack_numbers
from shopledger.llm.components import connected_components

#: Shingles that a task counts at once, and the slices of the 32 bits that it counts them by.
COUNTED_AT_ONCE = 4_000_000
SLICES = 256
#: The most shingles whose frequency is told to all tasks, about 5 MB.
FREQUENT = 1 << 20
RARELY = 4
PARITY_BITS = 256


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles (ASCII letters
    lower-cased), or of its whole word sequence if that is shorter."""
    words = (text or "").encode().lower().split()
    if len(words) < shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    count, mixed = len(words) - shingle + 1, np.uint64(0)
    for i in range(shingle):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def count_by_slice(shingle: int):
    """Counts (slice, shingles, counts) of a task's shingles by the upper half of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            ends = np.searchsorted(found, np.arange(1, SLICES) * (2**32 // SLICES))
            rows = [(i, f, c) for i, (f, c) in enumerate(zip(np.split(found, ends), np.split(counts, ends))) if len(f)]
            columns = [[i for i, _, _ in rows], [pack_numbers(np.diff(f, prepend=0)) for _, f, _ in rows], [pack_numbers(c) for _, _, c in rows]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["slice", "found", "counts"])

        for batch in batches:
            for text in batch.column(0):
                waiting.append((shingle_set(text.as_py(), shingle) >> np.uint64(32)).astype(np.int64))
                size += len(waiting[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        if size:
            yield counted()

    return tidy(count)


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the counts by shingle, of rows sorted by slice; rare shingles are left out."""
    rows = (row for batch in batches for row in batch.to_pylist())
    width = 2**32 // SLICES
    for i, parts in groupby(rows, lambda row: row["slice"]):
        total = np.zeros(width, np.int64)
        for part in parts:
            total[np.cumsum(unpack_numbers(part["found"]).astype(np.int64)) - i * width] += unpack_numbers(part["counts"])
        found = np.flatnonzero(total >= RARELY)
        yield pa.RecordBatch.from_arrays([pa.array(found + i * width), pa.array(total[found])], ["shingle", "texts"])


def frequent_shingles(docs: DataFrame, text: str, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted upper hash halves of the most frequent shingles, and the binary
    logarithm of the number of texts that hold them."""
    slices = docs.select(text).mapInArrow(count_by_slice(shingle), "slice int, found binary, counts binary")
    counts = stored(slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(tidy(add_counts), "shingle long, texts long"), "shingle-counts")
    power = F.floor(F.log2("texts")).cast("int")
    least, listed = 64, 0
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        listed += row["count"]
        if listed > FREQUENT:
            break
        least = row["power"]
    found = counts.where(power >= least).select("shingle", power.alias("power")).toPandas().sort_values("shingle")
    return found.shingle.to_numpy(np.uint64), found.power.to_numpy(np.uint8)


def least_shared(size, percent: int):
    """Shingles that a set shares with any set similar enough."""
    return (percent * size + 99) // 100


def first_shared(size, percent: int):
    """How many of those must be in both prefixes: a twentieth of the set, but four or more where it has them."""
    return np.minimum(least_shared(size, percent), np.maximum(4, size // 20))


def prefix_of(hashes: np.ndarray, percent: int, frequent: np.ndarray, power: np.ndarray) -> np.ndarray:
    """The set's first shingles in the order of frequency, then hash."""
    size = len(hashes)
    length = int(size - least_shared(size, percent) + first_shared(size, percent))
    for some in (hashes[: 3 * length], hashes):
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, some >> np.uint64(32)), len(frequent) - 1)
            rank = np.where(frequent[at] == some >> np.uint64(32), power[at], 0)
        else:
            rank = np.zeros(len(some), np.uint8)
        if np.count_nonzero(rank == 0) >= length:
            return some[rank == 0][:length]
    return hashes[np.argsort(rank, kind="stable")][:length]


def describe(shingle: int, percent: int, frequent):
    """(key, size, digest, prefix, parity) of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, power = frequent.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py(), shingle)
                odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                prefix = prefix_of(hashes, percent, known, power).view(np.int64) if len(hashes) else hashes.view(np.int64)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), prefix, np.packbits(odd.astype(bool)).view(np.int64)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), SET_TYPES)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "size", "digest", "prefix", "parity"])

    return tidy(run)


SET_TYPES = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))


def whole_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "hashes"])

    return tidy(run)


def similar(percent: int):
    """Keeps the pairs (a, b) whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (x.values.to_numpy().view(np.uint64) for x in (one, other))
                shared = np.count_nonzero(one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other)
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return tidy(run)


def sizes_fit(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def enough(a: str, b: str, percent: int) -> Column:
    """As :func:`first_shared`, for the smaller requirement of two sizes."""
    size = F.least(a, b)
    return F.least(F.floor((percent * size + 99) / 100), F.greatest(F.lit(4), F.floor(size / 20)))


def differing(a: str, b: str) -> Column:
    """Parity bits in which every set of one group differs from every set of
    another.  ``a`` and ``b`` hold the bits set in all sets of a group, then those
    set in any.  Two sets differ in at least as many shingles."""
    words = PARITY_BITS // 64
    sure = lambda x, y, i: F.col(x)[i].bitwiseAND(F.bitwise_not(F.col(y)[i + words]))
    return sum(F.bit_count(sure(a, b, i).bitwiseOR(sure(b, a, i))) for i in range(words))


def differ_little(a: str, b: str, percent: int) -> Column:
    """Whether the ``parity`` and ``size`` columns with these prefixes leave room for similar sets."""
    return differing(f"{a}parity", f"{b}parity") * (100 + percent) <= (100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size"))


class ShingleJoin:
    """The sets of ``docs``, and the links between them."""

    def __init__(self, docs: DataFrame, key: str, text: str, shingle: int, percent: int) -> None:
        self.percent, self.shingle = percent, shingle
        self.texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
        frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, shingle))
        columns = "key long, size long, digest binary, prefix array<long>, parity array<long>"
        self.sets = stored(self.texts.mapInArrow(describe(shingle, percent, frequent), columns), "shingle-sets")
        same = Window.partitionBy("size", "prefix")
        bits = [(f, i) for f in (F.bit_and, F.bit_or) for i in range(PARITY_BITS // 64)]
        nodes = (
            self.sets.where("size > 0 AND key IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("key").alias("node"), *(F.any_value(c).alias(c) for c in ("size", "prefix", "parity")))
            .withColumn("group", F.min("node").over(same))
            .withColumn("group_parity", F.array(*(f(F.col("parity")[i]).over(same) for f, i in bits)))
            .withColumn("parity", F.concat("parity", "parity"))
        )
        nodes = stored(nodes, "shingle-nodes")
        self.nodes = nodes.select("node", "group", "size", "parity")
        first = nodes.where(F.col("node") == F.col("group"))
        postings = first.select("group", "size", F.col("group_parity").alias("parity"), F.posexplode("prefix").alias("at", "token"))
        hub = F.min(F.struct("at", "group", "size")).over(Window.partitionBy("token"))
        shared = F.count(F.lit(1)).over(Window.partitionBy("token")) > 1
        self.postings = stored(
            postings.select("token", "group", "size", "parity", hub.alias("hub"), shared.alias("shared")).where("shared").drop("shared"), "shared-prefixes"
        )

    def verified(self, groups: DataFrame, components: DataFrame | None = None) -> DataFrame:
        """Links (a, b) between the nodes of group pairs (a_group, b_group)."""
        nodes = self.nodes if components is None else self.nodes.join(components, "node", "left")
        component = F.col("node") if components is None else F.coalesce("component", "node")
        nodes = nodes.select("node", "group", "size", "parity", component.alias("component"))
        one, other = (nodes.select(*(F.col(c).alias(f"{side}_{c}") for c in nodes.columns)) for side in "ab")
        pairs = stored(
            groups.join(one, "a_group")
            .join(other, "b_group")
            .where((F.col("a_component") != F.col("b_component")) & differ_little("a_", "b_", self.percent))
            .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
            .distinct(),
            "similar-candidates",
        )
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        sets = self.texts.join(wanted, "node", "left_semi").distinct().mapInArrow(whole_sets(self.shingle), "node long, hashes array<long>")
        sets = stored(sets, "candidate-sets")
        return (
            pairs.join(sets.toDF("a", "a_hashes"), "a")
            .join(sets.toDF("b", "b_hashes"), "b")
            .select("a", "b", "a_hashes", "b_hashes")
            .mapInArrow(similar(self.percent), "a long, b long")
        )

    def first_links(self) -> DataFrame:
        """Links to one group of each prefix shingle, that with the fewest rarer
        shingles, and between the first node of each group and its others."""
        pairs = (
            self.postings.where((F.col("hub.group") != F.col("group")) & sizes_fit("size", "hub.size", self.percent))
            .groupBy(F.col("hub.group").alias("a_group"), F.col("group").alias("b_group"), "size", F.col("hub.size").alias("hub_size"))
            .count()
            .where(F.col("count") >= enough("size", "hub_size", self.percent))
        )
        within = self.nodes.where(F.col("node") != F.col("group")).select(F.col("group").alias("a_group"), F.col("group").alias("b_group"))
        return self.verified(pairs.select("a_group", "b_group").union(within).distinct())

    def other_links(self, components: DataFrame) -> DataFrame:
        """Links between nodes of different ``components``."""
        placed = self.nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        least, most = F.min("component"), F.max("component")
        groups = placed.groupBy("group").agg(F.when(least == most, least).alias("component"))
        held = self.postings.drop("hub").join(groups, "group")
        by_token = Window.partitionBy("token")
        mixed = F.coalesce(F.min("component").over(by_token) != F.max("component").over(by_token), F.lit(True)) | (
            F.count("component").over(by_token) < F.count(F.lit(1)).over(by_token)
        )
        held = held.withColumn("mixed", mixed).where("mixed").drop("mixed")
        one, other = (held.select("token", *(F.col(c).alias(f"{side}_{c}") for c in ("group", "size", "parity", "component"))) for side in "ab")
        pairs = (
            one.join(other, "token")
            .where(
                (F.col("a_group") < F.col("b_group"))
                & F.coalesce(F.col("a_component") != F.col("b_component"), F.lit(True))
                & sizes_fit("a_size", "b_size", self.percent)
                & differ_little("a_", "b_", self.percent)
            )
            .groupBy("a_group", "b_group", "a_size", "b_size")
            .count()
            .where(F.col("count") >= enough("a_size", "b_size", self.percent))
        )
        within = groups.where("component IS NULL").select(F.col("group").alias("a_group"), F.col("group").alias("b_group"))
        return self.verified(pairs.select("a_group", "b_group").union(within), components)


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component) per row of ``docs``: the number of distinct
    word shingles, and the smallest key that links reach.  Texts link if the shingles that they share
    are at least ``percent`` of all that either has.

    A NULL or wordless text has no shingles and links with nothing.  Repeated rows
    come back as often as they are given; rows with the same key but different texts
    share their links.  A NULL key is never a component's name.  Texts may be of any length.
    """
    join = ShingleJoin(docs, key, text, shingle, percent)
    first = stored(join.first_links(), "first-links")
    links = first.union(join.other_links(stored(connected_components(first), "first-components")))
    components = connected_components(links).withColumnRenamed("node", "key")
    same = join.sets.where("size > 0").groupBy("digest").agg(F.min("key").alias("key"))
    named = same.join(components, "key", "left").select("digest", F.coalesce("component", "key").alias("component"))
    return (
        join.sets.join(named, "digest", "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component"))
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles."""
    found = similar_texts(table(spark, data_dir, "documents"), shingle=3, percent=90)
    return found.withColumnRenamed("component", "component_id")
