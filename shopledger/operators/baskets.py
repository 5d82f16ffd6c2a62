"""What sells together, and what to propose to whom."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.cleaning import CLEAN_LINES_SQL

MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.2
PROPOSALS = 5
LINES_PER_TASK = 500_000


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct (invoice_no, stock_code) of clean lines that have both."""
    return lines.select("invoice_no", "stock_code").dropna().distinct()


def product_associations(held: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Ordered pairs of products of :func:`baskets` on one invoice, with
    support, confidence and lift, from the two bounds up.

    A pair is never more frequent than its products, so only frequent products
    are paired.  Of those there are at most the mean products per invoice
    divided by ``min_support``, whatever the number of invoices, which also
    bounds the pairs of one invoice and makes them few enough to send to every
    task.  Both sides of a pair have the same columns, so they share one shuffle.
    """
    invoices = held.agg(F.count_distinct("invoice_no")).scalar()
    support, confidence = (F.lit(Decimal(str(x))) for x in (min_support, min_confidence))
    products = held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support * invoices)
    frequent = held.join(F.broadcast(products), "stock_code")
    pairs = (
        frequent.alias("one")
        .join(frequent.alias("other"), "invoice_no")
        .filter(F.col("one.stock_code") != F.col("other.stock_code"))
        .groupBy("one.stock_code", F.col("other.stock_code").alias("other_code"), "one.n", F.col("other.n").alias("other_n"))
        .agg(F.count(F.lit(1)).alias("invoice_count"))
    )
    both = F.col("invoice_count")
    return pairs.filter((both >= support * invoices) & (both >= confidence * F.col("n"))).select(
        "stock_code",
        "other_code",
        "invoice_count",
        (both / invoices).alias("support"),
        (both / F.col("n")).alias("confidence"),
        (both.cast("double") * invoices / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"),
    )


def product_recommendations(lines: DataFrame, rules: DataFrame, n: int = PROPOSALS) -> DataFrame:
    """Up to ``n`` products per customer that go with what they bought, by the
    best confidence of the ``rules`` (:func:`product_associations`) that
    propose them.  Bought products and codes without a digit (charges) are left out.

    One purchase may bring many proposals, so tasks are sized by lines.  Every
    product also proposes itself, without confidence, which marks what a customer
    has.  The rules of a product are at most its mean companions on an invoice
    divided by their least confidence, few enough to send to every task.  Lines
    of products that no rule names count for nothing and are left out before
    any line moves."""
    held = lines.select("customer_id", "stock_code").dropna()
    tasks = held.count() // LINES_PER_TASK + 1
    proposing = rules.filter(F.col("other_code").rlike("[0-9]")).select("stock_code", "other_code", "confidence")
    itself = proposing.select(F.col("other_code").alias("stock_code"), "other_code", F.lit(None).cast("double").alias("confidence")).distinct()
    offers = proposing.unionByName(itself)
    counting = held.join(F.broadcast(offers.select("stock_code")), "stock_code", "left_semi")
    bought = counting.repartition(tasks, "customer_id", "stock_code").distinct().repartition(tasks, "customer_id")
    proposed = (
        bought.join(F.broadcast(offers), "stock_code")
        .groupBy("customer_id", F.col("other_code").alias("stock_code"))
        .agg(F.max("confidence").alias("score"), F.bool_or(F.col("confidence").isNull()).alias("owned"))
        .filter(~F.col("owned"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return proposed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select("customer_id", "rank", "stock_code", "score")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

PRODUCT_ASSOCIATIONS_SQL = f"""WITH l AS ({CLEAN_LINES_SQL}),
b AS (SELECT DISTINCT invoice_no, stock_code FROM l WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
t AS (SELECT count(DISTINCT invoice_no) AS total FROM b),
p AS (SELECT stock_code, count(*) AS n FROM b GROUP BY 1),
j AS (SELECT x.stock_code, y.stock_code AS other_code, count(*) AS invoice_count
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY 1, 2)
SELECT j.stock_code, other_code, invoice_count, invoice_count / total AS support, invoice_count / p.n AS confidence,
       (invoice_count / p.n) / (o.n / total) AS lift
FROM j JOIN p ON p.stock_code = j.stock_code JOIN p o ON o.stock_code = other_code, t
WHERE 100 * invoice_count >= total AND 5 * invoice_count >= p.n"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH rules AS ({PRODUCT_ASSOCIATIONS_SQL}),
bought AS (SELECT DISTINCT customer_id, stock_code FROM ({CLEAN_LINES_SQL}) WHERE stock_code IS NOT NULL),
s AS (SELECT customer_id, other_code AS stock_code, max(confidence) AS score
      FROM bought JOIN rules USING (stock_code)
      WHERE regexp_matches(other_code, '[0-9]') AND (customer_id, other_code) NOT IN (SELECT (customer_id, stock_code) FROM bought)
      GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score
FROM s QUALIFY rank <= 5"""
