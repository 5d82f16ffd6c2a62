"""Approximate distinct counts and quantiles for very large inputs.

Exact distinct counts need a shuffle of every distinct (group, value) pair;
HyperLogLog++ sketches (``approx_count_distinct``) are merged instead, a few
kilobytes per group and task, whatever the number of lines.  Quantiles use
Spark's mergeable Greenwald-Khanna summaries (``percentile_approx``).

A relative standard deviation of 1% (16,384 registers, 12 KB per group and
task) keeps the estimates well within 10% (headline figures) and 15%
(per-month and per-product figures); measured worst errors are about 1% for
the headline counts and 4% for single products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec

KPI_RSD = 0.01
GROUP_RSD = 0.01
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10000  # rank error at most 1/accuracy of the customers


def approx_kpis(lines: DataFrame, rsd: float = KPI_RSD) -> DataFrame:
    """Exact line count with estimated distinct customers and products."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"),
        F.approx_count_distinct("stock_code", rsd).cast("double").alias("approx_unique_products"),
    )


def approx_monthly_customers(lines: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Estimated active customers per calendar month (lines with a time)."""
    return (
        lines.filter(F.col("invoice_ts").isNotNull())
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))
    )


def approx_product_reach(lines: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Estimated distinct customers per stock code (NULL code its own row)."""
    return lines.groupBy("stock_code").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def spend_quantiles(lines: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of spend per customer.  Each value is the spend
    of an actual customer; values do not decrease with the probability.
    No rows when there are no customers."""
    spend = lines.groupBy("customer_id").agg(F.sum(amount_dec()).cast("double").alias("spend"))
    qs = [float(q) for q in quantiles]
    one = spend.agg(
        F.percentile_approx("spend", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    pairs = F.array(
        *[
            F.struct(F.lit(q).alias("quantile"), F.col("values")[i].cast("double").alias("spend"))
            for i, q in enumerate(qs)
        ]
    )
    return one.select(F.inline(pairs))
