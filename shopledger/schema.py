"""Schemas of the invoice-line tables.

``RAW_SCHEMA`` is the typed raw line: what every source (Parquet table,
text export, workbook) is conformed to before cleaning.  ``CLEAN_COLUMNS``
and ``LIGHT_COLUMNS`` name the output columns of the two cleaning profiles.
"""

from pyspark.sql import types as T

RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("invoice_ts", T.TimestampNTZType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

# The table as the shop's loader stores it: customer numbers as doubles
# (``100199.0``), NaN allowed in the two numeric columns.
LOADED_SCHEMA = T.StructType(
    [
        f if f.name != "customer_id" else T.StructField("customer_id", T.DoubleType(), True)
        for f in RAW_SCHEMA.fields
    ]
)

# The text export: the same eight fields, all strings.
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

LIGHT_COLUMNS = RAW_COLUMNS + ("line_amount",)

CLEAN_COLUMNS = RAW_COLUMNS + (
    "line_amount",
    "year",
    "month",
    "day_of_week",
    "hour",
    "invoice_date",
    "day_name",
)

CLEAN_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("line_amount", T.DoubleType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("invoice_date", T.DateType(), True),
        T.StructField("day_name", T.StringType(), True),
    ]
)

WORKBOOK_LINE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("source_path", T.StringType(), True)]
)
