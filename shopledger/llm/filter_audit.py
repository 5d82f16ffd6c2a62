"""What each of several document filters removes, in every order they can run in.

Removing documents is a game: a coalition of filters removes every document
that fails any of them.  A document counts by the set of filters that it fails,
so a part of the corpus comes down to one count per coalition, whatever its size,
and every figure follows from those.

* A filter's step in an order removes what the coalition with it removes beyond
  the coalition before it.
* The Hart-Mas-Colell potential of a coalition is what it removes plus the
  potentials of the coalitions with one filter less, divided by its size.  A
  filter's Shapley value, its mean share over all orders, is the potential of all
  filters minus the potential without it.
"""

from __future__ import annotations

import string
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.common import give_back_memory, table

CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"
COUNTS = ("docs", "good", "toxic")
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

#: The filters by letter, in the order of their bits.  The last, a text that
#: another row has too, is the only one that needs more than the text itself.
FILTERS = "ABCDE"


def text_failures(texts: pd.Series) -> pd.Series:
    """For each text, the bits of the first four filters that it fails: under 200
    words (A), under half of the words distinct (B), over 3 % capital letters A to Z
    (C), any of the characters # $ % & * | (D)."""

    def failed(text: str) -> int:
        data = text.encode()
        words = data.split()
        capitals = len(data) - len(data.translate(None, CAPITALS))
        symbols = len(data.translate(None, SYMBOLS)) < len(data)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), symbols)
        return sum(f << i for i, f in enumerate(fails))

    found = texts.map(failed).astype("int64")
    give_back_memory()
    return found


def coalition_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each part by the exact set
    of filters that they fail.

    Equal texts are first counted together, by part and label, so a text
    copied a billion times costs one row a task.  All but one of them then fail
    the filter of repeated texts: the one with the smallest key stays.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.pandas_udf(text_failures, "long")(whole).alias("failed"),
    )
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic")))
    )
    same = ["digest", "part", "failed", "good", "toxic"]
    texts = (
        rows.join(marks, "key", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy(*same)
        .agg(F.count(F.lit(1)).alias("docs"), F.min("key").alias("first"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    original = (F.row_number().over(order) == 1).cast("long")
    repeated = F.col("failed") + F.lit(1 << FILTERS.index("E"))
    split = F.array(
        F.struct(F.col("failed"), F.col("original").alias("docs")),
        F.struct(repeated.alias("failed"), (F.col("docs") - F.col("original")).alias("docs")),
    )
    return (
        texts.withColumn("original", original)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed")
        .agg(F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(c)).alias(c) for c in ("good", "toxic")))
    )


def potentials(removed: np.ndarray) -> np.ndarray:
    """Hart-Mas-Colell potential of every coalition (a bit set, as its index)
    from what it removes, times the factorial of the number of filters, which
    makes all of them whole numbers."""
    filters = len(removed).bit_length() - 1
    potential = np.zeros(len(removed), np.int64)
    for coalition in range(1, len(removed)):
        without = [coalition ^ 1 << i for i in range(filters) if coalition >> i & 1]
        potential[coalition] = (factorial(filters) * removed[coalition] + potential[without].sum()) // len(without)
    return potential


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """One row per order and step, from at most one row per coalition."""
    everything = 2 ** len(FILTERS) - 1
    caught = np.arange(everything + 1)[:, None] & counts.failed.to_numpy() > 0
    removed, good, toxic = (caught @ counts[c].to_numpy() for c in COUNTS)
    potential = potentials(removed)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, bit in enumerate((1 << i for i in order), 1):
            now = before | bit
            rows.append(
                (counts.part.iloc[0], name, step, counts.docs.sum() - removed[now], removed[now] - removed[before])
                + (removed[bit] - removed[now] + removed[before], removed[everything] - removed[everything ^ bit])
                + (good[now] - good[before], toxic[now] - toxic[before], potential[everything] - potential[everything ^ bit])
            )
            before = now
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: documents kept after it, removed by
    it, failing its filter but removed earlier (redundant), failing no other
    filter (unique_fails), good and toxic ones removed, and the documents that its
    filter removes summed over all orders (shapley).

    A NULL text is empty, a NULL part the part ''.  Documents without a
    label are neither good nor toxic; with several labels, each 1 counts.  Of rows
    with equal texts all but one fail E, also if they share a key; a NULL
    key comes last.  Texts may be of any length.  An empty table gives no rows.
    """
    return coalition_counts(docs, labels, key, text, part).groupBy("part").applyInPandas(audit_part, STEPS)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of the five document filters in all 120 orders, by language."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
