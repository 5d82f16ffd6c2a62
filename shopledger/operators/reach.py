"""Distinct customers of any period, from one small summary per date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
#: Binary logarithm of a sketch's registers: 4 KB a date, estimates mostly within 2 %.
SKETCH_BITS = 12


def daily_reach(lines: DataFrame) -> DataFrame:
    """(invoice_date, customers): a mergeable sketch of each date's customers, from clean lines with a time."""
    dated = lines.filter(F.col("invoice_ts").isNotNull())
    return dated.groupBy("invoice_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def reach_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row with the estimated distinct customers of the dates ``first`` to ``last``, from :func:`daily_reach`."""
    chosen = summaries.filter(F.col("invoice_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("approx_customers"))


def customer_reach(summaries: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Estimated distinct customers of the ``period_days`` dates up to each date
    from the first to the last of :func:`daily_reach`, dates without sales included."""
    span = summaries.agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")).filter("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("invoice_date"))
    serves = F.explode(F.sequence("invoice_date", F.date_add("invoice_date", period_days - 1)))
    periods = (
        summaries.select(serves.alias("invoice_date"), "customers")
        .groupBy("invoice_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))
    )
    return dates.join(periods, "invoice_date", "left").fillna(0.0, ["approx_customers"])
