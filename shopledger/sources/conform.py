"""Imposing the typed raw line schema on each source.

``conform_invoice_lines`` types the loaded table (NaN to NULL, customer
numbers to bigint, prices to four places).  ``conform_export_rows`` types the
all-text export and splits off rows holding a value that fails its rule
(quarantine).  ``export_value_errors`` counts missing and failing values per
column in one pass, as a data-quality check of the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.parsing import TYPED_PARSERS, is_missing_text
from shopledger.functions.text import blank_to_null
from shopledger.schema import RAW_COLUMNS

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")


def _nan_to_null(col: str) -> Column:
    c = F.col(col)
    return F.when(~F.isnan(c), c)


# Workbook header names of the eight fields, in column order.
WORKBOOK_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}


def conform_invoice_lines(df: DataFrame, columns: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines in the typed schema, and the columns named in ``keep``; one row
    per input row, none dropped.

    ``columns`` renames source columns to ours first (for example
    :data:`WORKBOOK_COLUMNS` for frames that carry the workbook headers).
    Text, quantity and time are unchanged.  unit_price: NaN becomes NULL and
    other values are rounded to four places.  customer_id: NaN becomes NULL
    and a whole number becomes that bigint.  After this no NaN remains.
    """
    if columns:
        df = df.withColumnsRenamed(columns)
    return df.select(
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("description").cast("string").alias("description"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("invoice_ts").cast("timestamp_ntz").alias("invoice_ts"),
        F.round(_nan_to_null("unit_price").cast("double"), 4).alias("unit_price"),
        _nan_to_null("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("country").cast("string").alias("country"),
        *keep,
    )


CONFORMED_INVOICE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts,
       CASE WHEN isnan(unit_price) THEN NULL ELSE round(unit_price, 4) END AS unit_price,
       CASE WHEN isnan(customer_id) THEN NULL ELSE CAST(customer_id AS BIGINT) END AS customer_id,
       country
FROM invoice_lines
"""


def _typed_export(df: DataFrame) -> DataFrame:
    """Adds the typed value and an 'invalid' flag for each typed column."""
    cols = {}
    for name, parse in TYPED_PARSERS.items():
        cols[f"_typed_{name}"] = parse(F.col(name))
        cols[f"_bad_{name}"] = ~is_missing_text(name) & parse(F.col(name)).isNull()
    return df.withColumns(cols)


def _failed_columns(df: DataFrame) -> Column:
    names = [F.when(F.col(f"_bad_{n}"), F.lit(n)) for n in TYPED_PARSERS]
    return F.array_compact(F.array(*names))


def conform_export_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the text export into the raw line schema.

    Returns ``(typed, quarantine)``.  ``typed`` holds one row per input row
    whose values all pass (missing values become NULL; texts keep their text,
    only '' becomes NULL).  ``quarantine`` holds the other rows unchanged,
    plus ``failed_columns``, the names of the columns that failed.
    """
    t = _typed_export(df)
    any_bad = F.lit(False)
    for n in TYPED_PARSERS:
        any_bad = any_bad | F.col(f"_bad_{n}")
    t = t.withColumn("_any_bad", any_bad)
    typed = t.filter(~F.col("_any_bad")).select(
        *[
            blank_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(f"_typed_{c}").alias(c)
            for c in RAW_COLUMNS
        ]
    )
    quarantine = t.filter(F.col("_any_bad")).select(
        *RAW_COLUMNS, _failed_columns(t).alias("failed_columns")
    )
    return typed, quarantine


def export_value_errors(df: DataFrame) -> DataFrame:
    """Per export column: missing values, values failing their rule and the
    smallest failing value (binary text order).  One pass over the rows: a
    single global aggregate (partial per task), then an unpivot of 8 rows."""
    aggs = []
    for c in RAW_COLUMNS:
        if c in TEXT_COLUMNS:
            missing = F.col(c) == F.lit("")
            bad = F.lit(False)
        else:
            missing = is_missing_text(c)
            bad = ~missing & TYPED_PARSERS[c](F.col(c)).isNull()
        aggs += [
            F.count_if(missing).alias(f"{c}__missing"),
            F.count_if(bad).alias(f"{c}__invalid"),
            F.min(F.when(bad, F.col(c))).alias(f"{c}__min_invalid"),
        ]
    one = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__missing").alias("missing_count"),
            F.col(f"{c}__invalid").alias("invalid_count"),
            F.col(f"{c}__min_invalid").cast("string").alias("min_invalid"),
        )
        for c in RAW_COLUMNS
    ]
    return one.select(F.inline(F.array(*per_column)))


_EXPORT_RULES_SQL = r"""
WITH s AS (
  SELECT *,
    trim(quantity, ' ') AS q, trim(unit_price, ' ') AS p,
    trim(customer_id, ' ') AS cu, trim(invoice_ts, ' ') AS ts
  FROM export_rows
), m AS (
  SELECT *,
    (q IS NULL OR q = '' OR lower(q) = 'nan') AS q_miss,
    (p IS NULL OR p = '' OR lower(p) = 'nan') AS p_miss,
    (cu IS NULL OR cu = '' OR lower(cu) = 'nan') AS cu_miss,
    (ts IS NULL OR ts = '' OR lower(ts) = 'nan') AS ts_miss,
    CASE WHEN regexp_full_match(q, '-?[0-9]+(\.0{1,2})?')
         THEN TRY_CAST(regexp_extract(q, '^(-?[0-9]+)', 1) AS INTEGER) END AS q_val,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(p AS DOUBLE) END AS p_val,
    CASE WHEN regexp_full_match(cu, '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_extract(cu, '^([0-9]+)', 1) AS BIGINT) END AS cu_val,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN TRY_CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts_val
  FROM s
), r AS (
  SELECT *,
    (NOT q_miss AND q_val IS NULL) AS q_bad,
    (NOT p_miss AND p_val IS NULL) AS p_bad,
    (NOT cu_miss AND cu_val IS NULL) AS cu_bad,
    (NOT ts_miss AND ts_val IS NULL) AS ts_bad
  FROM m
)
"""

CONFORMED_EXPORT_ROWS_SQL = (
    _EXPORT_RULES_SQL
    + """
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, q_val AS quantity, ts_val AS invoice_ts,
       p_val AS unit_price, cu_val AS customer_id, nullif(country, '') AS country
FROM r
WHERE NOT (q_bad OR p_bad OR cu_bad OR ts_bad)
"""
)

EXPORT_VALUE_ERRORS_SQL = (
    _EXPORT_RULES_SQL
    + """
SELECT 'invoice_no' AS column_name, count(*) FILTER (WHERE invoice_no = '') AS missing_count,
       CAST(0 AS BIGINT) AS invalid_count, CAST(NULL AS VARCHAR) AS min_invalid FROM r
UNION ALL
SELECT 'stock_code', count(*) FILTER (WHERE stock_code = ''), 0, NULL FROM r
UNION ALL
SELECT 'description', count(*) FILTER (WHERE description = ''), 0, NULL FROM r
UNION ALL
SELECT 'quantity', count(*) FILTER (WHERE q_miss), count(*) FILTER (WHERE q_bad),
       min(quantity) FILTER (WHERE q_bad) FROM r
UNION ALL
SELECT 'invoice_ts', count(*) FILTER (WHERE ts_miss), count(*) FILTER (WHERE ts_bad),
       min(invoice_ts) FILTER (WHERE ts_bad) FROM r
UNION ALL
SELECT 'unit_price', count(*) FILTER (WHERE p_miss), count(*) FILTER (WHERE p_bad),
       min(unit_price) FILTER (WHERE p_bad) FROM r
UNION ALL
SELECT 'customer_id', count(*) FILTER (WHERE cu_miss), count(*) FILTER (WHERE cu_bad),
       min(customer_id) FILTER (WHERE cu_bad) FROM r
UNION ALL
SELECT 'country', count(*) FILTER (WHERE country = ''), 0, NULL FROM r
"""
)
