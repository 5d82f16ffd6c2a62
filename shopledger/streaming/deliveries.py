"""A clean lines table kept current while numbered deliveries arrive in any order.

Each micro-batch adds its clean lines to the table, and one row for every version of
an invoice that it holds, clean or not.  Readers take the lines of each invoice's
highest version.  So a batch costs what it brings, not what is stored, and neither
the order of arrival nor a replay changes the result.  Now and then the current
lines are written as a snapshot, so that readers start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopledger.operators.cleaning import clean_lines
from shopledger.operators.deliveries import ALL_DELIVERIES_SQL, DELIVERED_LINES_CTE_SQL
from shopledger.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, LOADED_SCHEMA
from shopledger.sources import storage
from shopledger.sources.conform import conform_invoice_lines
from shopledger.streaming import jobs

DELIVERED_SCHEMA = T.StructType([T.StructField("delivery_no", T.LongType()), *LOADED_SCHEMA.fields])
#: A clean line, or with ``is_line`` false the mark that a delivery held this invoice.
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("delivery_no", T.LongType()), T.StructField("is_line", T.BooleanType())])


def _rows(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The newest snapshot and the committed batches after it."""
    snapshot = jobs._latest_snapshot(spark, table, upto)
    batches = jobs.committed_batches(spark, table, snapshot[0] if snapshot else -1, upto)
    rows = spark.createDataFrame([], STORED_SCHEMA)
    for paths in ([snapshot[1]] if snapshot else [], list(batches.values())):
        if paths:
            rows = rows.unionByName(spark.read.schema(STORED_SCHEMA).parquet(*paths))
    return rows


def _current(rows: DataFrame) -> DataFrame:
    """The rows of each invoice's highest version, and those without an invoice number."""
    marks = rows.filter(~F.col("is_line"))
    highest = marks.groupBy("invoice_no").agg(F.max("delivery_no").alias("delivery_no"))
    return rows.join(highest, ["invoice_no", "delivery_no"], "left_semi").unionByName(rows.filter(F.col("invoice_no").isNull()))


def apply_deliveries(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = jobs.COMPACT_EVERY,
) -> StreamingQuery:
    """Add delivered lines, as loaded and with their ``delivery_no``, to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = conform_invoice_lines(batch, keep=("delivery_no",))
        lines = clean_lines(raw, keep=("delivery_no",)).withColumn("is_line", F.lit(True))
        marks = raw.filter(F.col("invoice_no").isNotNull()).select("invoice_no", "delivery_no").distinct()
        jobs.write_batch(lines.unionByName(marks.withColumn("is_line", F.lit(False)), allowMissingColumns=True), table, batch_id)
        folder = f"{jobs._snapshots(table)}/{jobs.SNAPSHOT_PREFIX}{batch_id}"
        if (batch_id + 1) % compact_every == 0 and not storage.complete_versions(spark, folder, jobs.ATTEMPT_PREFIX):
            _current(_rows(spark, table, upto=batch_id)).write.parquet(storage.new_version(folder, jobs.ATTEMPT_PREFIX))

    return jobs._run(raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now, processing_time)


def read_delivered_lines(spark: SparkSession, table: str) -> DataFrame:
    """The clean lines as they stand after all deliveries so far."""
    return _current(_rows(spark, table)).filter("is_line").select(*CLEAN_COLUMNS, "delivery_no")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``line_deliveries``: the final result.

APPLY_DELIVERIES_SQL = f"""WITH delivered AS (
  SELECT * FROM ({ALL_DELIVERIES_SQL}) QUALIFY invoice_no IS NULL OR delivery_no = max(delivery_no) OVER (PARTITION BY invoice_no)),
{DELIVERED_LINES_CTE_SQL}
SELECT * EXCLUDE (delivery_no), delivery_no FROM clean"""
