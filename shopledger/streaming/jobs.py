"""Streaming jobs over invoice lines and workbook uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL, clean_lines
from shopledger.operators.customers import CUSTOMER_SEGMENTS_SQL, segment_label
from shopledger.schema import CLEAN_SCHEMA, LOADED_SCHEMA, WORKBOOK_LINE_SCHEMA
from shopledger.sources import storage
from shopledger.sources.conform import conform_invoice_lines
from shopledger.sources.workbooks import DECODED_SCHEMA, decode_workbook_files

BATCH_COLUMN = "batch_id"

WORKBOOK_LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"

# New files taken per micro-batch: bounds a batch (and its state update) when
# a stream first starts on a folder that already holds a long history.
MAX_FILES_PER_TRIGGER = 1000


# ---------------------------------------------------------------------------
# Sources

#: How much older than the newest file read a landing file may be. Copies keep
#: old modification times, so in effect no file is too old.
MAX_FILE_AGE = "36500d"


def read_line_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE, schema: StructType = LOADED_SCHEMA,
) -> DataFrame:
    """New Parquet files of loaded invoice lines landing in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_workbook_listing_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """New Parquet files of a stored workbook listing landing in ``folder``."""
    reader = spark.readStream.schema(WORKBOOK_LISTING_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_landing_workbooks_stream(
    spark: SparkSession, folder: str, glob: str = "*.xlsx", max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """New workbook files landing in ``folder`` (recursively), as a binary listing."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def clean_stream(raw_stream: DataFrame) -> DataFrame:
    """The full cleaning profile applied to a stream of loaded lines."""
    return clean_lines(conform_invoice_lines(raw_stream))


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk (checkpointed to the
    checkpoint folder) instead of the JVM heap; advisable when state holds
    millions of customers.  Must be set before a query first starts."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


# ---------------------------------------------------------------------------
# Running a query


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a query with the availableNow or processing-time trigger."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a query; with ``available_now`` it processes what has landed
    and the call waits for it to stop."""
    query = _start(writer, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


COMPACT_EVERY = 50
SNAPSHOT_PREFIX = "upto="
ATTEMPT_PREFIX = "attempt="


def _snapshots(table: str) -> str:
    return f"{table}_snapshots"


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={batch_id}"


def committed_batches(spark: SparkSession, table: str, after: int = -1, upto: int | None = None) -> dict[int, str]:
    """Batch id -> the first complete attempt folder, for the batches later
    than ``after`` and not later than ``upto``.

    A micro-batch is written into a fresh ``attempt=`` folder; an attempt cut
    short has no commit marker and is ignored, and so are the attempts after
    the first complete one, so each batch counts exactly once."""
    out = {}
    prefix = f"{BATCH_COLUMN}="
    for name, full in storage.list_dirs(spark, table):
        batch_id = int(name[len(prefix):]) if name.startswith(prefix) else -1
        if batch_id > after and (upto is None or batch_id <= upto):
            done = storage.complete_versions(spark, full, ATTEMPT_PREFIX)
            if done:
                out[batch_id] = done[0]
    return out


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write micro-batch ``batch_id`` into a fresh attempt folder.

    A batch replayed after a restart is written again, because the state store
    commits only what has been read; readers take its first complete attempt."""
    df.write.parquet(storage.new_version(_batch_folder(table, batch_id), ATTEMPT_PREFIX))


def read_batches(spark: SparkSession, table: str, paths: list[str], schema=None) -> DataFrame | None:
    """The given committed attempt folders as one DataFrame with the
    ``batch_id`` column (the attempt column is dropped); None if empty."""
    if not paths:
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("attempt")


def _latest_snapshot(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int, str] | None:
    """(batch id, folder) of the newest complete snapshot at most ``upto``."""
    best = None
    for name, full in storage.list_dirs(spark, _snapshots(table)):
        if not name.startswith(SNAPSHOT_PREFIX):
            continue
        n = int(name[len(SNAPSHOT_PREFIX):])
        if upto is not None and n > upto:
            continue
        done = storage.complete_versions(spark, full, ATTEMPT_PREFIX)
        if done and (best is None or n > best[0]):
            best = (n, done[0])
    return best


def latest_rows(
    spark: SparkSession, table: str, keys: list[str], values: list[str], upto: int | None = None
) -> DataFrame:
    """Newest row per key of a batch-keyed table: the newest complete
    snapshot plus the committed batches after it, folded with ``max_by`` on
    the batch id."""
    snap = _latest_snapshot(spark, table, upto)
    after = snap[0] if snap else -1
    paths = [path for _, path in sorted(committed_batches(spark, table, after, upto).items())]
    parts = []
    batches = read_batches(spark, table, paths)
    if batches is not None:
        parts.append(batches.select(*keys, *values, BATCH_COLUMN))
    if snap is not None:
        parts.append(spark.read.parquet(snap[1]).select(*keys, *values).withColumn(BATCH_COLUMN, F.lit(snap[0])))
    if not parts:
        raise FileNotFoundError(f"no committed batches under {table}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _batch_writer(table: str, keys: list[str], values: list[str], compact_every: int = COMPACT_EVERY):
    """foreachBatch function writing the groups a micro-batch changed to
    ``<table>/batch_id=N/attempt=...``, once per batch.  Every
    ``compact_every`` batches it also writes the newest row per key as a
    snapshot, so readers never fold more than ``compact_every`` batches on
    top of one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            folder = f"{_snapshots(table)}/{SNAPSHOT_PREFIX}{batch_id}"
            if not storage.complete_versions(spark, folder, ATTEMPT_PREFIX):
                snapshot = latest_rows(spark, table, keys, values, upto=batch_id)
                snapshot.write.parquet(storage.new_version(folder, ATTEMPT_PREFIX))

    return write


# ---------------------------------------------------------------------------
# Jobs


def stream_clean_lines(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean lines as they arrive and append them to the Parquet table."""
    writer = (
        clean_stream(raw_stream)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now, processing_time)


def append_clean_lines(raw_stream: DataFrame, path: str) -> None:
    """Clean the lines that have arrived and append them to the clean table stored
    under ``path``, for its batch readers to find (:func:`storage.read_processed`).

    The stream goes on with the table's newest version if that is its own.  If a batch run
    has replaced the table since, the stream builds a version anew from all its input."""
    spark = raw_stream.sparkSession
    version = storage.streamed_version(spark, path) or storage.new_version(path)
    stream_clean_lines(raw_stream, version, f"{path}_checkpoints/{version.rsplit('/', 1)[-1]}")
    if not storage.path_exists(spark, f"{version}/{storage.SUCCESS_MARKER}"):
        storage.mark_complete(spark, version)


def read_streamed_clean_lines(spark: SparkSession, table: str) -> DataFrame:
    """The streamed clean table (only committed files are read)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(table)


def stream_hourly_revenue(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running revenue and lines per (invoice_date, hour); no watermark, so
    late lines still count in their own period."""
    running = (
        clean_stream(raw_stream)
        .filter(F.col("invoice_ts").isNotNull())
        .groupBy("invoice_date", "hour")
        .agg(F.sum(amount_dec()).alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(table, ["invoice_date", "hour"], ["revenue", "order_count"], compact_every))
    )
    return _run(writer, available_now, processing_time)


def read_hourly_revenue(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_rows(spark, table, ["invoice_date", "hour"], ["revenue", "order_count"])
    return latest.select(
        "invoice_date", "hour", F.col("revenue").cast("double").alias("total_revenue"), "order_count"
    )


def stream_customer_segments(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running spend and lines per customer (state per customer)."""
    running = (
        clean_stream(raw_stream)
        .groupBy("customer_id")
        .agg(F.sum(amount_dec()).alias("spent"), F.count("invoice_no").alias("order_count"))
    )
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(table, ["customer_id"], ["spent", "order_count"], compact_every))
    )
    return _run(writer, available_now, processing_time)


def read_customer_segments(
    spark: SparkSession, table: str, high: float = 1000, medium: float = 100
) -> DataFrame:
    latest = latest_rows(spark, table, ["customer_id"], ["spent", "order_count"])
    return latest.select(
        "customer_id",
        F.col("spent").cast("double").alias("total_spent"),
        "order_count",
        segment_label(F.col("spent"), high, medium).alias("segment"),
    )


def stream_kpis(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> list[StreamingQuery]:
    """Running headline totals plus exact distinct customers and products.

    Three queries on the same source, started together: a stateful global
    aggregate (revenue, lines, first and last time) and two stateful
    de-duplications that emit each customer and each stock code once into
    their own file sinks.
    """
    clean = clean_stream(raw_stream)
    totals = clean.groupBy().agg(
        F.sum(amount_dec()).alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.min("invoice_ts").alias("start_date"),
        F.max("invoice_ts").alias("end_date"),
    )
    writers = [
        totals.withColumn("_k", F.lit(0))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(
            _batch_writer(
                f"{table}/totals", ["_k"], ["revenue", "total_orders", "start_date", "end_date"], compact_every
            )
        ),
        clean.select("customer_id")
        .dropDuplicates(["customer_id"])
        .writeStream.format("parquet")
        .option("path", f"{table}/customers")
        .option("checkpointLocation", f"{checkpoint}/customers")
        .outputMode("append"),
        clean.select("stock_code")
        .dropDuplicates(["stock_code"])
        .writeStream.format("parquet")
        .option("path", f"{table}/products")
        .option("checkpointLocation", f"{checkpoint}/products")
        .outputMode("append"),
    ]
    started = [_start(w, available_now, processing_time) for w in writers]
    if available_now:
        for q in started:
            q.awaitTermination()
    return started


def read_kpis(spark: SparkSession, table: str) -> DataFrame:
    totals = latest_rows(spark, f"{table}/totals", ["_k"], ["revenue", "total_orders", "start_date", "end_date"])
    customers = spark.read.schema("customer_id bigint").parquet(f"{table}/customers")
    products = spark.read.schema("stock_code string").parquet(f"{table}/products")
    n_customers = customers.select(F.count_distinct("customer_id")).scalar()
    n_products = products.select(
        F.count_distinct("stock_code") + F.coalesce(F.max(F.when(F.col("stock_code").isNull(), 1)), F.lit(0))
    ).scalar()
    return totals.select(
        F.col("revenue").cast("double").alias("total_revenue"),
        "total_orders",
        n_customers.alias("unique_customers"),
        n_products.cast("bigint").alias("unique_products"),
        "start_date",
        "end_date",
    )


def stream_ingest_workbooks(
    listing_stream: DataFrame,
    lines_table: str,
    errors_table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode new workbook files once per micro-batch; write the lines and
    the unreadable-file records to batch-id folders of their tables, once
    per batch."""
    decoded = decode_workbook_files(listing_stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            lines = batch.filter(F.col("error").isNull()).drop("error")
            errors = batch.filter(F.col("error").isNotNull()).select(
                F.col("source_path").alias("path"), F.col("error").alias("reason")
            )
            write_batch(lines, lines_table, batch_id)
            write_batch(errors, errors_table, batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now, processing_time)


def read_ingested_workbook_lines(spark: SparkSession, lines_table: str) -> DataFrame:
    """All lines of the committed micro-batches, each batch once."""
    names = [f.name for f in DECODED_SCHEMA.fields if f.name != "error"]
    paths = [p for _, p in sorted(committed_batches(spark, lines_table).items())]
    batches = read_batches(spark, lines_table, paths)
    if batches is None:
        return spark.createDataFrame([], WORKBOOK_LINE_SCHEMA)
    return batches.select(*names)


def read_ingest_errors(spark: SparkSession, errors_table: str) -> DataFrame:
    """Unreadable files (path, reason) of the committed micro-batches."""
    paths = [p for _, p in sorted(committed_batches(spark, errors_table).items())]
    batches = read_batches(spark, errors_table, paths)
    if batches is None:
        return spark.createDataFrame([], "path string, reason string")
    return batches.select("path", "reason")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``: the final results
# after the whole table has streamed in.

STREAM_HOURLY_REVENUE_SQL = f"""WITH {LINES_CTE_SQL}
SELECT invoice_date, hour, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY invoice_date, hour"""

STREAM_CUSTOMER_SEGMENTS_SQL = f"""SELECT customer_id, total_spent, order_count, segment
FROM ({CUSTOMER_SEGMENTS_SQL}) s"""

STREAM_KPIS_SQL = f"""WITH {LINES_CTE_SQL}
SELECT CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT stock_code) + CASE WHEN count(*) FILTER (WHERE stock_code IS NULL) > 0 THEN 1 ELSE 0 END
           AS unique_products,
       min(invoice_ts) AS start_date, max(invoice_ts) AS end_date
FROM clean"""
