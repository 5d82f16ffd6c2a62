"""Token counts from a cache keyed by the digests of content and tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import byte_bpe
from shopledger.llm.common import free_name, stored, table
from shopledger.sources.storage import dataset_key, path_exists, storage_root

#: A text with more tokens is over the limit.
TOKEN_LIMIT = 512


def file_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) as counted by the tokenizer with this digest.  Two
    runs at once may have added the same text; it comes back once."""
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    counts = spark.read.schema("digest binary, n_tokens long, tokenizer string").parquet(cache)
    return counts.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with the column n_tokens in place of any of this name.

    Texts whose digest the table at ``cache`` lacks are encoded once each and
    appended to it.  NULL counts as the empty text.  The counts of a changed
    tokenizer file are kept apart.  Every Python worker must find
    ``tokenizer_file`` under the same path.
    """
    spark, tokenizer = docs.sparkSession, file_digest(tokenizer_file)
    digest = free_name(docs, "digest")
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.drop("n_tokens").withColumn(digest, F.unhex(F.sha2(content, 256)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = byte_bpe(tokenizer_file).count(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["digest"], pa.array(counts)], ["digest", "n_tokens"])

    texts = docs.select(F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text"))
    # copies go before the join: each task then sends a text once, however often it occurs
    misses = texts.dropDuplicates(["digest"]).join(read_cache(spark, cache, tokenizer), "digest", "left_anti")
    counted = misses.mapInArrow(count, "digest binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    wanted = texts.select("digest").distinct().join(read_cache(spark, cache, tokenizer), "digest")
    return keyed.join(stored(wanted, "known-counts").withColumnRenamed("digest", digest), digest).drop(digest)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = f"{storage_root(spark)}/shopledger/llm/token-counts/{dataset_key(data_dir)}"
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", size.alias("n_bytes"))
    return count_tokens(docs, tokenizer, cache).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
