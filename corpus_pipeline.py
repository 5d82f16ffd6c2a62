"""From raw documents to token ids: drop poor texts, near-duplicates and
benchmark leaks, then encode what is left.

Each stage works on all that the stage before it kept, written and read again
in between, so that a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.common import stored, table
from shopledger.llm.decontamination import drop_leaks
from shopledger.llm.quality_rules import keep_good
from shopledger.llm.simhash import keep_one_of_each
from shopledger.llm.word_bpe import encode_and_decode


#: Encoding comes last, when the stages before have filled the executors' heaps, so its blocks are small.
BLOCK_BYTES = 1 << 23


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, tokenizer, block_bytes=BLOCK_BYTES)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
