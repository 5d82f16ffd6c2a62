"""Visits and lapses of customers, kept up to date as invoice lines stream in.

A line may arrive weeks late and still join two visits or end a lapse, so no
watermark can close either.  Instead each micro-batch adds what it tells about
customers, summed up, to a table in which every batch counts once, also when it is
replayed after a restart.  Visits and lapses follow from that table, whose size is
that of the purchases, not of the lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL
from shopledger.streaming.jobs import _run, clean_stream, committed_batches, read_batches, write_batch

VISIT_GAP_HOURS = 6
SILENT_DAYS = 90

PURCHASES = "customer_id bigint, invoice_no string, invoice_ts timestamp_ntz, lines bigint, revenue decimal(38,4)"
PURCHASE_DATES = "customer_id bigint, invoice_date date"
LAPSES = "customer_id bigint, last_purchase_date date, returned_on date"


def _read(spark: SparkSession, table: str, schema: str, upto: int | None = None) -> DataFrame:
    """The rows of the committed batches, each batch once."""
    found = read_batches(spark, table, list(committed_batches(spark, table, upto=upto).values()), f"{schema}, batch_id int, attempt string")
    return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


def _each_batch(
    raw_stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    timed = clean_stream(raw_stream).filter(F.col("invoice_ts").isNotNull())
    return _run(timed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(work), available_now, processing_time)


def stream_visits(
    raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Add the purchases of new lines, one row per customer, invoice and time, to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        purchases = batch.groupBy("customer_id", "invoice_no", "invoice_ts").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(amount_dec()).cast("decimal(38,4)").alias("revenue")
        )
        write_batch(purchases, table, batch_id)

    return _each_batch(raw_stream, write, checkpoint, available_now, processing_time)


def read_visits(spark: SparkSession, table: str, gap_hours: int = VISIT_GAP_HOURS) -> DataFrame:
    """The visits so far: a customer's purchases, each at most ``gap_hours`` after the one before."""
    in_time = Window.partitionBy("customer_id").orderBy("invoice_ts")
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    starts = F.coalesce(F.col("invoice_ts") > F.lag("invoice_ts").over(in_time) + gap, F.lit(True))
    return (
        _read(spark, table, PURCHASES)
        .withColumn("starts", starts.cast("int"))
        .withColumn("visit", F.sum("starts").over(in_time))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("invoice_ts").alias("visit_start"),
            F.max("invoice_ts").alias("visit_end"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.sum("lines").alias("order_count"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
        .drop("visit")
    )


def lapses(dates: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Silences of more than ``silent_days`` in the purchase dates (customer_id,
    invoice_date): the date before each, and the date after it if there is one."""
    in_time = Window.partitionBy("customer_id").orderBy("invoice_date")
    latest = dates.agg(F.max("invoice_date")).scalar()
    following = F.lead("invoice_date").over(in_time)
    silent = dates.distinct().select("customer_id", F.col("invoice_date").alias("last_purchase_date"), following.alias("returned_on"))
    return silent.filter(F.date_diff(F.coalesce("returned_on", latest), "last_purchase_date") > silent_days)


def stream_lapsed_customers(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    silent_days: int = SILENT_DAYS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add the purchase dates of new lines to ``table``, and to ``<table>_reports`` the
    lapses and returns that they make known, each once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select("customer_id", "invoice_date").distinct(), table, batch_id)
        now = lapses(_read(spark, table, PURCHASE_DATES, upto=batch_id), silent_days)
        write_batch(now.exceptAll(read_lapse_reports(spark, table, upto=batch_id - 1)), f"{table}_reports", batch_id)

    return _each_batch(raw_stream, write, checkpoint, available_now, processing_time)


def read_lapse_reports(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """All lapses and returns as they were reported.  Late lines can have made some obsolete."""
    return _read(spark, f"{table}_reports", LAPSES, upto).distinct()


def read_lapsed_customers(spark: SparkSession, table: str, silent_days: int = SILENT_DAYS) -> DataFrame:
    """The lapses by all lines so far."""
    return lapses(_read(spark, table, PURCHASE_DATES), silent_days)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``: the final results.

STREAM_VISITS_SQL = f"""WITH {LINES_CTE_SQL},
s AS (SELECT *, coalesce(invoice_ts > lag(invoice_ts) OVER w + INTERVAL 6 HOURS, true) AS starts
      FROM clean WHERE invoice_ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS visit FROM s)
SELECT customer_id, min(invoice_ts) AS visit_start, max(invoice_ts) AS visit_end, count(DISTINCT invoice_no) AS invoice_count,
       count(*) AS order_count, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue
FROM v GROUP BY customer_id, visit"""

STREAM_LAPSED_CUSTOMERS_SQL = f"""WITH {LINES_CTE_SQL},
d AS (SELECT DISTINCT customer_id, invoice_date FROM clean WHERE invoice_ts IS NOT NULL),
n AS (SELECT customer_id, invoice_date AS last_purchase_date,
             lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_on FROM d)
SELECT * FROM n WHERE coalesce(returned_on, (SELECT max(invoice_date) FROM d)) - last_purchase_date > 90"""
