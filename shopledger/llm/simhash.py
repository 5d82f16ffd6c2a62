"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A fingerprint has a bit set where over half of the text's shingle hashes have
it.  Texts link if their fingerprints differ in few bits.  Equal fingerprints
are compared once.

The 64 bits fall into ``radius + 2`` parts; two fingerprints within the
radius agree in at least two of them.  So fingerprints are sorted by each pair of
parts, and by population count within, and only runs that agree there are
compared.  A long run becomes tiles of bounded size; a pair of tiles whose
population counts differ by more than the radius is skipped, and the rest are
compared with exclusive-or and bit counts.  Nothing else is left out, so the
links found connect the same texts as a comparison of all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import give_back_memory, stored, table, tidy
from shopledger.llm.components import connected_components

SEED = 42
TILE = 4096
#: Runs up to this length are compared together, longer ones each by itself.
SHORT_RUN = 64

#: Bits of every byte value, to add up how often each bit of a hash is set.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles (ASCII letters lower-cased); 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(joined[s:e], SEED) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())), np.uint64
    )
    by_byte = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def near_links(prints: np.ndarray, radius: int, side: np.ndarray | None = None) -> np.ndarray:
    """Index pairs that connect the fingerprints as all pairs within
    ``radius`` would, but never more than there are fingerprints.  With
    ``side``, only pairs of different sides count."""
    rest, found = np.arange(len(prints)), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= radius
            if side is not None:
                near &= side[rest] != side[at]
            if near.any():
                found += [(at, x) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return np.array(found, np.int64).reshape(-1, 2)


def run_links(prints: np.ndarray, runs: np.ndarray, radius: int) -> np.ndarray:
    """Index pairs within ``radius`` inside each run of equal ``runs``, a sorted array."""
    _, first, length = np.unique(runs, return_index=True, return_counts=True)
    long = [near_links(prints[s : s + n], radius) + s for s, n in zip(first, length) if n > SHORT_RUN]
    at = np.flatnonzero(np.repeat(length <= SHORT_RUN, length))
    short = []
    for step in range(1, SHORT_RUN):
        a, b = at[:-step], at[step:]
        same = runs[a] == runs[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
        short.append(np.stack([a[near], b[near]], axis=1))
    return np.concatenate([np.empty((0, 2), np.int64), *long, *short])


TILES = "part int, agreed long, low int, high int, prints array<long>, nodes array<long>, links array<struct<a:long,b:long>>"


def compare_in_tiles(radius: int):
    """Cuts a partition of sorted fingerprints into tiles.  A tile's own links
    are found at once; the runs at its two ends may go on in other tiles, so
    they are returned to be compared with those."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                frame = batch.slice(start, TILE).to_pandas()
                prints, nodes = frame.print.to_numpy(), frame.node.to_numpy()
                runs = np.cumsum((frame[["part", "agreed"]].diff() != 0).any(axis=1).to_numpy())
                links = nodes[run_links(prints.view(np.uint64), runs, radius)]
                rows = []
                for run in sorted({runs[0], runs[-1]}):
                    end = np.flatnonzero(runs == run)
                    rows.append(
                        {
                            "part": frame.part[end[0]],
                            "agreed": frame.agreed[end[0]],
                            "low": frame.ones[end].min(),
                            "high": frame.ones[end].max(),
                            "prints": prints[end],
                            "nodes": nodes[end],
                            "links": [] if rows else [{"a": a, "b": b} for a, b in links.tolist()],
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=TILE_SCHEMA)

    return compare


TILE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("agreed", pa.int64()), ("low", pa.int32()), ("high", pa.int32())]
    + [("prints", pa.list_(pa.int64())), ("nodes", pa.list_(pa.int64()))]
    + [("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))]
)


def compare_tile_pairs(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                prints = np.array(pair["prints"] + pair["other_prints"], np.int64).view(np.uint64)
                nodes = np.array(pair["nodes"] + pair["other_nodes"], np.int64)
                links = nodes[near_links(prints, radius, np.arange(len(nodes)) < len(pair["nodes"]))]
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return compare


def part_masks(parts: int) -> list[int]:
    """For every two of the ``parts`` of 64 bits, a signed mask of their bits."""
    bounds = [64 * i // parts for i in range(parts + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(bits, 2)]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints (print, node)
    that connect them as all pairs within ``radius`` bits would."""
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(mask)).alias("agreed"))
            for i, mask in enumerate(part_masks(radius + 2))
        )
    )
    order = ["part", "agreed", "ones", "print"]
    runs = prints.select("print", "node", F.bit_count("print").alias("ones"), F.inline(keys))
    tiles = stored(
        runs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(tidy(compare_in_tiles(radius)), TILES)
        .withColumn("tile", F.monotonically_increasing_id()),
        "fingerprint-tiles",
    )
    ends = tiles.drop("links")
    others = ends.select("part", "agreed", *(F.col(c).alias(f"other_{c}") for c in ("tile", "low", "high", "prints", "nodes")))
    pairs = ends.join(others, ["part", "agreed"]).where(
        (F.col("tile") < F.col("other_tile"))
        & (F.col("low") - F.col("other_high") <= radius)
        & (F.col("other_low") - F.col("high") <= radius)
    )
    between = pairs.select("prints", "nodes", "other_prints", "other_nodes").mapInArrow(tidy(compare_tile_pairs(radius)), "a long, b long")
    return tiles.select(F.inline("links")).union(between)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """(key, fingerprint, component) per row of ``docs``: the component is the
    smallest key that links of at most ``radius`` bits reach.

    A NULL text counts as empty; texts without words share fingerprint zero.
    Repeated rows come back as often as they are given.  A NULL key is never a
    component's name; the component is NULL if only NULL keys are in it.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        found = texts.map(lambda t: fingerprint(t, shingle)).astype("int64")
        give_back_memory()
        return found

    simhash = F.pandas_udf(fingerprints, "long")
    prints = stored(docs.select(F.col(key).cast("long").alias("key"), simhash(F.col(text)).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("key").alias("node")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), radius))
    components = distinct.join(reached, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component")
    )
    return prints.join(components, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without the near-duplicates of a row with a smaller key.  Rows
    with a NULL key stay, and so do repeats of a kept row's key."""
    found = near_duplicates(docs, key, text, shingle, radius)
    dropped = stored(found.where(F.col("component") != F.col(key)).select(F.col(key)).distinct(), "near-duplicates")
    return docs.join(dropped, key, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("component", "component_id")
