"""Token ids in Huffman-coded files.

The code is canonical, limited in length, and fits the counts of ids in the
whole corpus; its table of lengths lies beside the data.  Documents are stored
in key order, in blocks that decode independently.  A block notes the bit
offset of every ``CHECKPOINT``-th id, so that a table look-up per id decodes
all stretches between two offsets side by side.

Files are Parquet: ``<path>/code`` (id, bits) and ``<path>/blocks``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import byte_bpe
from shopledger.llm.common import pack_numbers, stored, table, unpack_numbers
from shopledger.sources.storage import storage_root

LONGEST_CODE = 20
CHECKPOINT = 512
#: A block is closed once it has so many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: Ends every document in the files.
END_ID = 2

BLOCKS = "part int, first long, keys array<long>, lengths array<long>, offsets array<long>, data binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The best code lengths up to ``longest`` for these counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit into codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        items = np.concatenate([leaves, packages])
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < n)  # which items are leaves
        items = items[by_weight]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


class Code:
    """The canonical code of (id, bits) pairs: codes rise with length, then id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort([ids, bits])
        self.ids, bits = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        width = 1 << (LONGEST_CODE - bits)  # how many table entries start with the code
        first = np.cumsum(width) - width
        size = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids], self.bits[self.ids] = first >> (LONGEST_CODE - bits), bits
        self.id_at, self.bits_at = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.uint8)
        self.id_at[: width.sum()], self.bits_at[: width.sum()] = np.repeat(self.ids, width), np.repeat(bits, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' codes one after the other, and the checkpoints' bit offsets."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        words = np.zeros((int(ends[-1]) if len(ids) else 0) // 32 + 2, np.uint64)
        at = starts >> 5
        placed = self.code[ids] << (64 - bits - (starts & 31)).astype(np.uint64)  # in the 64 bits from word ``at`` on
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if len(ids):
            sums = np.add.reduceat(placed, first)  # codes don't overlap, so that adding sets their bits
            words[at[first]] += sums >> np.uint64(32)
            words[at[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), starts[::CHECKPOINT]

    def decode(self, data: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids; each step reads the next id of every stretch."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        from_byte = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        found = np.zeros((CHECKPOINT, len(offsets)), np.uint32)
        at = offsets.astype(np.int64).copy()
        for step in range(CHECKPOINT):
            if step == n - (len(offsets) - 1) * CHECKPOINT:
                at = at[:-1]  # the last stretch ends here
            ahead = from_byte[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32) & np.uint32((1 << LONGEST_CODE) - 1)
            found[step, : len(at)] = self.id_at[ahead]
            at += self.bits_at[ahead]
        return found.T.ravel()[:n]


def encode_texts(tokenizer_file: str, end_id: int):
    """(key, text) to (key, ids): packed, with the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, lengths = tokenizer.encode(part["text"].to_pylist())
                own = np.split(ids, np.cumsum(lengths)[:-1])
                packed = [pack_numbers(np.append(x, end_id)) for x in own]
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(packed, pa.binary())], ["key", "ids"])

    return encode


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            more = np.bincount(unpack_numbers(ids.as_py()), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["id", "n"])


def write_blocks(code: Code):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, n, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            data, offsets = code.encode(np.concatenate(texts))
            row = {"part": 0, "first": first, "keys": keys, "lengths": list(map(len, texts)), "offsets": offsets, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            for key, packed in zip(batch["key"], batch["ids"]):
                keys.append(key.as_py())
                texts.append(unpack_numbers(packed.as_py()))
                n += len(texts[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    keys, texts, n, first = [], [], 0, first + n
        if keys:
            yield block()

    return write


BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    + [("offsets", pa.list_(pa.int64())), ("data", pa.binary())]
)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` and write the ids, in the order of ``key``,
    to the new folder ``path``.

    A NULL text counts as empty: its ids are the end id alone.  NULL keys come
    first; repeated rows are stored as often as they are given.  Every Python
    worker must find ``tokenizer_file`` under the same path.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    encoded = stored(texts.mapInArrow(encode_texts(tokenizer_file, end_id), "key long, ids binary"), "token-ids")
    counts = encoded.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most the vocabulary
    ids, bits = counts.id.to_numpy(np.int64), code_lengths(counts.n.to_numpy(np.int64))
    code = spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), "id long, bits int")
    code.coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((ids, bits))
    blocks = encoded.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: write_blocks(Code(*shared.value))(batches), BLOCKS
    )
    blocks.withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of every document in the files at ``path``: how many
    ids lie before it, and its own as little-endian 32-bit numbers."""
    code = spark.read.parquet(f"{path}/code").toPandas()  # at most the vocabulary
    shared = spark.sparkContext.broadcast((code.id.to_numpy(np.int64), code.bits.to_numpy(np.int64)))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).orderBy("part").collect()  # a row per file
    before, total = {}, 0
    for part, size in sizes:
        before[part], total = total, total + size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Code(*shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = decoder.decode(row["data"], np.array(row["offsets"]), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                own = [x.tobytes() for x in np.split(ids, ends[:-1])]
                starts = before[row["part"]] + row["first"] + ends - lengths
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(starts), pa.array(own, pa.binary())], ["key", "start", "ids"])

    return blocks.mapInArrow(read, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{storage_root(spark)}/shopledger/llm/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
