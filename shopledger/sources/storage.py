"""Stored tables: the clean-lines Parquet table, JSON exports and reports.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.

Nothing is overwritten or deleted.  Every write goes to a new version folder
``<path>/run-<UTC time>-<id>`` that this run creates; readers take the
newest *complete* version, one holding the ``_SUCCESS`` marker that Spark's
committer writes at job commit.  A run stopped mid-write leaves no marker, so
readers never see a partial copy and the next run writes a fresh one;
replacing a table is writing a newer version.  Old versions stay until the
storage's own retention rules remove them.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import __version__
from shopledger.functions.calendar import calendar_parts
from shopledger.functions.money import amount_dec
from shopledger.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

SUCCESS_MARKER = "_SUCCESS"
STREAM_LOG = "_spark_metadata"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``, which
    must be set when the session is built."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("build the session with spark.checkpoint.dir set to a folder that all executors share")
    return root.rstrip("/")


def dataset_key(source: str, fingerprint: str = "") -> str:
    """A stable folder name for the tables derived from one source."""
    base = os.path.basename(source.rstrip("/")) or "data"
    digest = hashlib.sha1(f"{source}|{fingerprint}".encode("utf-8")).hexdigest()[:12]
    return f"{base}-{digest}"


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Bytes, file count and modification time of the source table (one
    content-summary call, no listing loop on the driver), so tables and
    streaming checkpoints built from one version of the data are not reused
    for another."""
    p, fs = hadoop_path(spark, source)
    if not fs.exists(p):
        return "missing"
    summary = fs.getContentSummary(p)
    modified = fs.getFileStatus(p).getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{modified}"


def store_path(spark: SparkSession, source: str, name: str) -> str:
    """``<storage root>/shopledger/<library version>/<source key>/<name>``,
    where ``source`` is the input table the stored data derives from."""
    key = dataset_key(source, source_fingerprint(spark, source))
    return f"{storage_root(spark)}/shopledger/v{__version__}/{key}/{name}"


def stream_path(spark: SparkSession, source: str, name: str) -> str:
    """Where a stream over ``source`` keeps its output and checkpoint.  For a
    folder, which gains files, the place depends on its path alone, so that a
    restart goes on where the last run ended.  A single file can only be
    replaced, and then makes a new stream."""
    p, fs = hadoop_path(spark, source)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return f"{storage_root(spark)}/shopledger/streams/{dataset_key(source)}/{name}"
    return store_path(spark, source, name)


def hadoop_path(spark: SparkSession, path: str):
    """(Hadoop Path, FileSystem) for ``path``, for metadata calls on any
    file system the cluster can read (HDFS, object stores, local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


VERSION_PREFIX = "run-"


def new_version(path: str, prefix: str = VERSION_PREFIX) -> str:
    """A fresh, time-ordered folder name under ``path`` for one write."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``; none if it is missing."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()]


def complete_versions(spark: SparkSession, path: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Complete version folders under ``path``, oldest first."""
    found = [
        full
        for name, full in list_dirs(spark, path)
        if name.startswith(prefix) and path_exists(spark, f"{full}/{SUCCESS_MARKER}")
    ]
    return sorted(found, key=lambda f: f.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, path: str, prefix: str = VERSION_PREFIX) -> str | None:
    """The newest complete version under ``path``, or None."""
    done = complete_versions(spark, path, prefix)
    return done[-1] if done else None


def streamed_version(spark: SparkSession, path: str) -> str | None:
    """The version under ``path`` that a stream appends to, which its sink's
    log tells, unless a complete version is newer."""
    newest = max((full for name, full in list_dirs(spark, path) if name.startswith(VERSION_PREFIX)), default=None)
    complete = latest_version(spark, path)
    streamed = [v for v in {newest, complete} - {None} if path_exists(spark, f"{v}/{STREAM_LOG}")]
    return max((v for v in streamed if complete is None or v >= complete), default=None)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All complete versions under ``path`` as one table, for tables that each run adds to."""
    versions = complete_versions(spark, path)
    return spark.read.schema(schema).parquet(*versions) if versions else spark.createDataFrame([], schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written version of a table."""
    return latest_version(spark, path) is not None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker of a folder that several jobs filled."""
    p, fs = hadoop_path(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(p, False).close()


def write_processed(lines: DataFrame, path: str, partition_by: tuple[str, ...] = ("year", "month")) -> str:
    """Store the clean table as a new version under ``path``; returns its
    folder.  Partitioned by year and month so later period filters prune whole
    folders.  Late lines scatter months over all tasks, so the lines are
    rebalanced by month first: small months are gathered, large ones split.
    What follows from other columns is worked out again after that, not moved."""
    target = new_version(path)
    if partition_by:
        derived = {"line_amount": amount_dec().cast("double")} | calendar_parts()
        moved = [c for c in CLEAN_COLUMNS if c not in derived or c in partition_by]
        lines = lines.select(*moved).hint("rebalance", *(F.col(c) for c in partition_by)).withColumns(derived)
    lines = lines.select(*CLEAN_COLUMNS)
    lines.write.partitionBy(*partition_by).parquet(target)
    return target


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the newest complete clean table under ``path`` with its declared
    schema and column order."""
    return read_processed_version(spark, _require_latest(spark, path))


def read_processed_version(spark: SparkSession, version: str) -> DataFrame:
    """Scan one stored version of the clean table."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(version).select(*CLEAN_COLUMNS)


def _require_latest(spark: SparkSession, path: str) -> str:
    found = latest_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"no complete table under {path}")
    return found


def write_table(df: DataFrame, path: str) -> str:
    """Store ``df`` as a new Parquet version under ``path``; returns its folder."""
    target = new_version(path)
    df.write.parquet(target)
    return target


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete Parquet version under ``path``."""
    return spark.read.parquet(_require_latest(spark, path))


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) from a few
    driver threads so their jobs overlap; results in input order.  Each job
    still runs on the executors; the threads only submit and wait."""
    actions = list(actions)
    if len(actions) <= 1 or max_workers <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        return list(pool.map(lambda a: a(), actions))


def _json_shape(name: str, df: DataFrame) -> DataFrame:
    if name == "kpis" and "start_date" in df.columns:
        rest = [c for c in df.columns if c not in ("start_date", "end_date")]
        return df.select(
            *rest,
            F.struct(F.col("start_date").alias("start"), F.col("end_date").alias("end")).alias("date_range"),
        )
    return df


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as JSON Lines: NULLs kept,
    timestamps as text."""
    (
        df.write.option("ignoreNullFields", "false")
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dataset written by :func:`write_json` with its own schema."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def export_json(results: dict[str, DataFrame], folder: str, max_workers: int = 8) -> DataFrame:
    """Write each named result as a JSON Lines dataset, one object per row,
    NULL fields as null and timestamps as 'yyyy-MM-dd HH:mm:ss' text;
    ``kpis`` nests its dates under ``date_range`` as ``start`` and ``end``.

    The export is a new version ``<folder>/run-.../<name>`` that replaces the
    earlier ones once all results are written (its ``_SUCCESS`` marker comes
    last).  The writes are independent jobs and are submitted concurrently.
    Returns one row per result with ``records``, counted by reading back the
    written lines.
    """
    spark = next(iter(results.values())).sparkSession
    run = new_version(folder)
    paths = {name: f"{run}/{name}" for name in results}
    run_concurrently(
        [lambda n=n, d=d: write_json(_json_shape(n, d), paths[n]) for n, d in results.items()], max_workers
    )
    mark_complete(spark, run)
    counts = [
        spark.read.text(paths[name]).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("result_name"), "records"
        )
        for name in results
    ]
    combined = counts[0]
    for c in counts[1:]:
        combined = combined.unionByName(c)
    return combined


def read_exported(results: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The newest complete export read back with the results' written
    schemas, so later steps (the text report) reuse them instead of
    recomputing."""
    spark = next(iter(results.values())).sparkSession
    run = _require_latest(spark, folder)
    return {name: read_json(spark, f"{run}/{name}", _json_shape(name, df).schema) for name, df in results.items()}
