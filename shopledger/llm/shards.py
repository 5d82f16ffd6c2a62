"""A reproducible shuffle of rows into shards, by arithmetic alone.

Rows are numbered in key order.  A keyed permutation of the row numbers (a
Feistel network with cycle walking) gives each row its place in the shuffle;
the place gives shard and slot.  So shards differ by one row at most, and
anyone can compute where a row number went, or which row lies in a slot,
without the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import free_name, stored, table

ROUNDS = 4
#: Steps that a walk may take.  It ends far sooner: fewer than one place in this
#: many lies outside, or there are fewer places outside than this.
MOST_STEPS = 64


def _sides(n: int) -> tuple[int, int]:
    """A rectangle of at least ``n`` cells with less than a row to spare."""
    rows = max(1, math.isqrt(n))
    return rows, -(-n // rows)


def _network(x: Column, n: int, seed: int, forward: bool) -> Column:
    """One pass of the permutation over the cells of the rectangle: in turn,
    row and column move by a hash of the other."""
    rows, columns = _sides(n)
    state = F.struct(F.floor(x / columns).cast("long").alias("r"), F.pmod(x, F.lit(columns)).cast("long").alias("c"))
    for i in range(ROUNDS) if forward else reversed(range(ROUNDS)):
        state = _once(state, lambda s: _move(s, rows, columns, seed, i, 1 if forward else -1))
    return _once(state, lambda s: s.r * columns + s.c)


def _once(x: Column, f: Callable[[Column], Column]) -> Column:
    """``f(x)`` with ``x`` computed once, however often ``f`` uses it."""
    return F.element_at(F.transform(F.array(x), lambda value: f(value)), 1)


def _move(s: Column, rows: int, columns: int, seed: int, i: int, sign: int) -> Column:
    by = lambda value: F.xxhash64(value, F.lit(seed), F.lit(i))
    if i % 2:
        return F.struct(F.pmod(s.r + sign * F.pmod(by(s.c), F.lit(rows)), F.lit(rows)).alias("r"), s.c.alias("c"))
    return F.struct(s.r.alias("r"), F.pmod(s.c + sign * F.pmod(by(s.r), F.lit(columns)), F.lit(columns)).alias("c"))


def permuted(x: Column, n: int, seed: int, forward: bool = True) -> Column:
    """Where the permutation of 0 to ``n`` - 1 takes ``x``, or with ``forward``
    false what it takes to ``x``.  A place outside is permuted again until it
    falls inside."""
    step = lambda at: _network(at, n, seed, forward)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), step(x), lambda at, _: F.when(at < n, at).otherwise(step(at)))
    return _once(walked, lambda at: F.when(at < n, at).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long")))


def number_rows(rows: DataFrame, order: list[str], into: str) -> tuple[DataFrame, int]:
    """``rows`` with their number from 0 in the order of ``order``, and how many they are."""
    at, part, before = (free_name(rows, c) for c in ("at", "part", "before"))
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id()  # the partition in the upper bits, the row in the lower 33
    placed = stored(spread.withColumn(at, position), "ordered-rows")
    part_of = F.shiftright(F.col(at), 33)
    sizes = [(r[0], r[1]) for r in placed.groupBy(part_of).count().orderBy(part_of).collect()]  # a row per partition
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    offsets = rows.sparkSession.createDataFrame(starts, f"{part} long, {before} long")
    numbered = placed.withColumn(part, part_of).join(F.broadcast(offsets), part)
    return numbered.withColumn(into, F.col(before) + F.col(at).bitwiseAND(F.lit((1 << 33) - 1))).drop(part, before, at), total


def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with the columns shard and slot in place of any that it has
    under these names.

    The same rows, order and seed give the same shuffle.  NULLs come first in
    the order; rows equal in it are alike, so that it doesn't matter which of
    them comes first if ``order`` names every column.  No rows give no rows.
    """
    kept = rows.select(*(f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot")))
    number = free_name(kept, "number")
    numbered, total = number_rows(kept, order, number)
    place = free_name(numbered, "place")
    placed = numbered.withColumn(place, permuted(F.col(number), max(total, 1), seed))
    return placed.select(
        *(f"`{c}`" for c in kept.columns),
        F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col(place) / shards).cast("long").alias("slot"),
    )


def row_in_slot(shard: Column, slot: Column, total: int, shards: int = 16, seed: int = 0) -> Column:
    """The number, in key order, of the row that lies in a slot."""
    return permuted(slot * shards + shard, total, seed, forward=False)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, docs.columns).withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
