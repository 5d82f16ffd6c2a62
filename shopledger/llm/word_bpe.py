"""BPE for tokenizers that drop white space: every distinct word is encoded once.

Texts are split into words and gathered into blocks.  A block keeps each of
its words once and the texts as positions in that list.  The words of all
blocks meet in the task that their hash names, which encodes each distinct
word once; the ids go back to the blocks, where the positions put the texts
together again.  So what moves between tasks is each block's distinct words,
not every word of the corpus.  Decoding joins ids to the tokenizer's pieces.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm.byte_bpe import spans
from shopledger.llm.common import pack, pack_numbers, stored, table, tidy, unpack, unpack_numbers

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 25
#: Words of one bucket that a task remembers before it starts afresh.
MOST_WORDS = 1_000_000
#: Compression of what moves between tasks.
LEVEL = 9

BLOCKS = "block string, keys array<long>, lengths array<int>, positions binary, words array<struct<bucket:int,words:binary>>"


class Block:
    """Texts of a block as numbers of words.  Word ``i`` of bucket ``b`` has the number ``i * buckets + b``."""

    def __init__(self, buckets: int):
        self.buckets, self.bytes = buckets, 0
        self.keys, self.texts = [], []
        self.numbers: dict[bytes, int] = {}
        self.words: list[list[bytes]] = [[] for _ in range(buckets)]

    def add(self, key: int | None, text: str | None) -> None:
        data = (text or "").encode()
        words = data.split()
        for word in words:
            if word in self.numbers:
                continue
            bucket = zlib.crc32(word) % self.buckets
            self.numbers[word] = len(self.words[bucket]) * self.buckets + bucket
            self.words[bucket].append(word)
        self.keys.append(key)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.bytes += len(data)

    def row(self) -> dict:
        """The block with each bucket's words from frequent to rare, so that most
        positions are small numbers.  Drops what it no longer needs on the way."""
        lengths, positions = list(map(len, self.texts)), np.concatenate(self.texts)
        self.texts, self.numbers = [], {}
        times = np.bincount(positions, minlength=self.buckets * max(map(len, self.words)))
        moved, words = np.zeros(len(times), np.uint32), []
        for bucket, own in enumerate(self.words):
            order = np.argsort(-times[bucket :: self.buckets][: len(own)], kind="stable")
            moved[order * self.buckets + bucket] = np.arange(len(own)) * self.buckets + bucket
            if own:
                words.append({"bucket": bucket, "words": pack(b"\n".join([own[i] for i in order]), LEVEL)})
        positions = moved[positions]
        return {
            "block": uuid.uuid4().hex,
            "keys": self.keys,
            "lengths": lengths,
            "positions": pack_numbers(positions, LEVEL),
            "words": words,
        }


BLOCK_SCHEMA = pa.schema(
    [("block", pa.string()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("positions", pa.binary())]
    + [("words", pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())])))]
)


def split_words(buckets: int, block_bytes: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(buckets)
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                block.add(key.as_py(), text.as_py())
                if block.bytes >= block_bytes:
                    yield pa.RecordBatch.from_pylist([block.row()], schema=BLOCK_SCHEMA)
                    block = Block(buckets)
        if block.keys:
            yield pa.RecordBatch.from_pylist([block.row()], schema=BLOCK_SCHEMA)

    return split


def encode_words(tokenizer_file: str):
    """(block, bucket, words), sorted by bucket, to (block, bucket, lengths, ids),
    each distinct word encoded once.  No word is in two buckets."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task has one core: threads of its own would only take memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, bytes] = {}
        bucket = None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                words = unpack(row["words"]).split(b"\n")
                if row["bucket"] != bucket or len(known) > MOST_WORDS:
                    bucket = row["bucket"]
                    known.clear()
                new = [w for w in words if w not in known]
                for start in range(0, len(new), 10_000):
                    part = new[start : start + 10_000]
                    encodings = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
                    known.update(zip(part, [np.array(e.ids, "<u4").tobytes() for e in encodings]))
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                flat = np.frombuffer(b"".join(ids), "<u4")
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "bucket": row["bucket"], "lengths": pack_numbers(lengths, LEVEL), "ids": pack_numbers(flat, LEVEL)}]
                )

    return encode


def put_together(buckets: int, pieces: list[str]):
    """Blocks with the ids of their words to (key, ids, decoded)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_of = np.array(pieces, object)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                encoded = {e["bucket"]: (unpack_numbers(e["lengths"]).astype(np.int64), unpack_numbers(e["ids"])) for e in row["encoded"] or []}
                counts = np.zeros(buckets, np.int64)
                counts[list(encoded)] = [len(lengths) for lengths, _ in encoded.values()]
                first = np.cumsum(counts) - counts
                order = sorted(encoded)
                lengths = np.concatenate([np.empty(0, np.int64), *(encoded[b][0] for b in order)])
                ids = np.concatenate([np.empty(0, np.uint32), *(encoded[b][1] for b in order)])
                del encoded
                starts = np.cumsum(lengths) - lengths
                numbers = unpack_numbers(row["positions"])
                ends = np.cumsum(row["lengths"])
                for start in range(0, len(ends), 500):
                    keys, found, decoded = row["keys"][start : start + 500], [], []
                    for end, length in zip(ends[start : start + 500], row["lengths"][start : start + 500]):
                        own = numbers[end - length : end]
                        own = first[own % buckets] + own // buckets
                        own_ids = ids[spans(starts[own], lengths[own])]
                        found.append(own_ids.astype("<u4").tobytes())
                        decoded.append(" ".join(piece_of[own_ids]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(found, pa.binary()), pa.array(decoded, pa.string())], ["key", "ids", "decoded"]
                    )

    return join


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(key, ids, decoded) per row of ``docs``: the ids of the whole text as
    little-endian 32-bit numbers, and the text that they decode to.

    For tokenizers that split at white space, drop it, and decode by joining
    pieces with spaces.  A NULL text counts as empty and has no ids.  Repeated
    rows and NULL keys come back as they are given.  Every Python worker must
    find ``tokenizer_file`` under the same path.  Smaller blocks take less memory
    and move more words between tasks; the result is the same.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.decoder is not None or tokenizer.encode(" \n", add_special_tokens=False).ids:
        raise ValueError(f"{tokenizer_file} does not drop white space")
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    blocks = stored(texts.mapInArrow(tidy(split_words(buckets, block_bytes)), BLOCKS), "word-blocks")
    encoded = (
        blocks.select("block", F.inline("words"))
        .repartition(F.col("bucket"))
        .sortWithinPartitions("bucket")
        .mapInArrow(tidy(encode_words(tokenizer_file)), "block string, bucket long, lengths binary, ids binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "lengths", "ids")).alias("encoded"))
    )
    return (
        blocks.drop("words")
        .join(encoded, "block", "left")
        .mapInArrow(tidy(put_together(buckets, pieces)), "key long, ids binary, decoded string")
        .withColumnRenamed("key", key)
    )


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_and_decode(table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
