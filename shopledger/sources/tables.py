"""Reading the stored tables.

A *data folder* holds one Parquet dataset per table
(``<data_dir>/invoice_lines.parquet`` and so on).  Reads are lazy; only the
columns and rows an analysis needs reach the scan (column pruning and filter
pushdown happen in Catalyst).
"""

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
EXPORT_ROWS = "export_rows"
WORKBOOK_FILES = "workbook_files"
LINE_DELIVERIES = "line_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded invoice lines, as the shop's loader stores them."""
    return read_table(spark, data_dir, INVOICE_LINES)


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text export of the other sales channel."""
    return read_table(spark, data_dir, EXPORT_ROWS)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing of uploaded workbook files (path, content, ...)."""
    return read_table(spark, data_dir, WORKBOOK_FILES)


def read_line_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of a partner shop, with the number of the delivery that brought them."""
    return read_table(spark, data_dir, LINE_DELIVERIES)


def read_landing_files(spark: SparkSession, landing_dir: str, glob: str = "*.xlsx") -> DataFrame:
    """Uploaded workbooks straight from a landing folder (recursively), with the
    columns of a binary-file listing: path, modification_time, length, content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .withColumnRenamed("modificationTime", "modification_time")
    )
