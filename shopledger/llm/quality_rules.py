"""Quality rules whose limits follow the data.

Each text is measured (symbols per word, share of repeated lines and words,
mean word length).  Per language and source, a mergeable quantile sketch of
every measure gives the usual range, and a text far outside it is rejected.
A small source takes much of its range from its language, and a small language
from all texts; the more texts it has, the more its own count.  A fixed base
rule rejects very short texts and those that mostly repeat themselves, and keeps
them out of the sketches.

The sketch counts values in buckets whose bounds grow by a fixed ratio, so a
quantile is right to ``PRECISION`` of its value, two sketches merge by adding
their counts, and the result does not depend on how rows were partitioned.
Copies count once: a text found a million times doesn't narrow its source's range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopledger.llm.common import free_name, give_back_memory, stored, table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

PRECISION = 0.002
SMALLEST = 1e-4
#: Of two ranges, that of the wider group counts as much as this many texts of the narrower one.
PRIOR_TEXTS = 20
#: Per measure, the share of texts beyond each end of the middle range, how many times its width further is
#: still usual, and the least such distance, for sources whose texts are all alike.
SPREADS = {"symbols_per_word": (0.25, 3.0, 0.05), "word_length": (0.1, 2.0, 0.5)}
#: Most texts repeat nothing.  These measures are compared among the texts that repeat something, and by
#: ratio: if the top tenth starts at ``b`` and the lowest ends at ``a``, shares up to ``b * b / a`` are usual,
#: and up to ``LEAST_RATIO * b`` in any case.
REPETITION = {"repeated_lines": 0.1, "repeated_words": 0.1}
LEAST_RATIO = 2.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.  Words are runs of anything but ASCII white
    space; a word counts as repeated if a window of three words around it
    occurs twice or more, the first time included."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map((text or "").count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    windows = ids[:-2] * len(number) + ids[1:-1]
    if len(number) >= 1 << 21:  # three numbers don't fit into 63 bits
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(number) + ids[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.concatenate([np.isin(windows, again), [False, False]])
    return int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    counts = pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)
    give_back_memory()
    return counts


def base_failed(counts: Column) -> Column:
    return (counts.n_words < LEAST_WORDS) | (
        100 * counts.n_repeat_words > MOST_REPEATED_PERCENT * counts.n_words
    )


def measures(counts: Column) -> dict[str, Column]:
    per = lambda part, whole: counts[part] / F.greatest(counts[whole], F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words"),
    }


def group_key(*columns: str | Column) -> Column:
    """One text for a group; NULLs form groups of their own."""
    return F.to_json(F.struct(*columns))


def sketch(texts: DataFrame, text: str, by: tuple[str, str], counts: str) -> DataFrame:
    """Quantile sketches (language, source, measure, bucket, n) of the texts that pass the base rule."""
    growth = math.log((1 + PRECISION) / (1 - PRECISION))
    bucket = lambda x: F.when(x >= SMALLEST, F.ceil(F.log(x) / growth).cast("int"))
    values = F.array(*(F.struct(F.lit(k).alias("measure"), bucket(x).alias("bucket")) for k, x in measures(F.col(counts)).items()))
    return (
        texts.select(F.col(by[0]).alias("language"), F.col(by[1]).alias("source"), F.col(counts).alias("counts"), F.xxhash64(text))
        .distinct()
        .select("language", "source", F.inline(F.when(~base_failed(F.col("counts")), values)))
        .groupBy("language", "source", "measure", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def range_limits(sketches: DataFrame) -> DataFrame:
    """The usual range (low, high) of every measure in every scope, given (scope, measure, bucket, n), and its number of texts."""
    repetition = F.col("measure").isin(*REPETITION)
    whole = Window.partitionBy("scope", "measure")
    ratio = (1 + PRECISION) / (1 - PRECISION)
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(2 * F.pow(F.lit(ratio), "bucket") / (ratio + 1))
    of_measure = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("measure")]
    tail = of_measure({m: s[0] for m, s in SPREADS.items()} | REPETITION)
    quantile = lambda q: F.min(F.when(F.col("up_to") >= q * F.col("texts"), F.col("value")))
    a, b = F.col("a"), F.col("b")
    reach = F.greatest(of_measure({m: s[1] for m, s in SPREADS.items()}) * (b - a), of_measure({m: s[2] for m, s in SPREADS.items()}))
    return (
        sketches.where(F.col("bucket").isNotNull() | ~repetition)
        .groupBy("scope", "measure", "bucket")
        .agg(F.sum("n").alias("n"))
        .select("scope", "measure", value.alias("value"), F.sum("n").over(whole.orderBy("bucket")).alias("up_to"), F.sum("n").over(whole).alias("texts"))
        .groupBy("scope", "measure")
        .agg(quantile(tail).alias("a"), quantile(1 - tail).alias("b"), F.max("texts").alias("texts"))
        .select(
            "scope",
            "measure",
            "texts",
            F.when(repetition, 0.0).otherwise(a - reach).alias("low"),
            F.when(repetition, F.least(b * F.greatest(b / a, F.lit(LEAST_RATIO)), F.lit(1.0))).otherwise(b + reach).alias("high"),
        )
    )


def usual_ranges(sketches: DataFrame) -> DataFrame:
    """Per language and source (as ``group``) a map from measure to the lowest and highest usual value."""
    scopes = [F.concat(F.lit("source "), group_key("language", "source")), F.concat(F.lit("language "), group_key("language")), F.lit("all")]
    limits = range_limits(sketches.select(F.explode(F.array(*scopes)).alias("scope"), "measure", "bucket", "n"))
    groups = sketches.select("language", "source").distinct()
    levels = groups.select(group_key("language", "source").alias("group"), F.posexplode(F.array(*scopes)).alias("level", "scope"))
    of_level = [F.max(F.when(F.col("level") == i, F.struct("texts", "low", "high"))).alias(f"level{i}") for i in range(len(scopes))]

    def blended(limit: str) -> Column:
        found = F.col(f"level{len(scopes) - 1}")[limit]
        for i in reversed(range(len(scopes) - 1)):
            own = F.col(f"level{i}")
            found = F.coalesce((own.texts * own[limit] + PRIOR_TEXTS * found) / (own.texts + PRIOR_TEXTS), found)
        return found.alias(limit)

    return (
        levels.join(limits, "scope")
        .groupBy("group", "measure")
        .agg(*of_level)
        .groupBy("group")
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct(blended("low"), blended("high"))))).alias("usual"))
    )


def judge(docs: DataFrame, text: str = "text", by: tuple[str, str] = ("lang", "source"), into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``, in place of any of this name:
    the counts of each text, ``base_failed`` and ``kept``.

    A NULL text counts as empty and fails the base rule.  NULL languages and
    sources form groups of their own.  Repeated rows are judged alike.  Texts
    are read whole, however long; an empty table stays empty.
    """
    counts, group = free_name(docs, "counts"), free_name(docs, "group")
    measured = docs.withColumn(counts, text_counts(F.col(text)))
    sketches = stored(sketch(measured, text, by, counts), "quantile-sketches")
    ranges = stored(usual_ranges(sketches), "usual-ranges")
    usual = free_name(docs, "usual")
    c = F.col(counts)
    inside = F.lit(True)
    for name, x in measures(c).items():
        inside &= F.coalesce(x.between(F.col(usual)[name].low, F.col(usual)[name].high), F.lit(True))
    key = group_key(F.col(by[0]).alias("language"), F.col(by[1]).alias("source"))
    verdict = F.struct(f"{counts}.*", base_failed(c).alias("base_failed"), (~base_failed(c) & inside).alias("kept"))
    return (
        measured.withColumn(group, key)
        .join(ranges.select(F.col("group").alias(group), F.col("usual").alias(usual)), group, "left")
        .select(*(F.col(f"`{x}`") for x in docs.columns if x.lower() != into.lower()), verdict.alias(into))
    )


def keep_good(docs: DataFrame, text: str = "text", by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` whose text passes, with unchanged columns."""
    verdict = free_name(docs, "quality")
    return judge(docs, text, by, verdict).where(F.col(verdict).kept).select(*(f"`{c}`" for c in docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "quality.*").drop("n_lines")
