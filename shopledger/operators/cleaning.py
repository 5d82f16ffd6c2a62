"""The two cleaning profiles and the cleaning funnel.

Input is conformed raw lines (:func:`shopledger.sources.conform.conform_invoice_lines`).

* Full profile (:func:`clean_lines`): drop anonymous lines, drop NULL or ''
  descriptions (tested before trimming, so spaces-only passes), keep
  quantity > 0 and unit_price > 0; then title-case the description and add
  the line amount and calendar parts.  15 columns.
* Light profile (:func:`clean_lines_light`): drop anonymous lines and
  non-positive quantities or prices only; descriptions stay raw.  9 columns.

Returns are dropped by sign, not netted, and repeated lines stay: revenue is
gross.  All steps are narrow (no shuffle) and fuse into the scan's
whole-stage-codegen stage; the predicates reach the Parquet reader.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.calendar import calendar_parts, year_month
from shopledger.functions.money import amount_dec
from shopledger.functions.text import CATEGORY_PATTERN, category, title_case
from shopledger.schema import CLEAN_COLUMNS, LIGHT_COLUMNS
from shopledger.sources.conform import CONFORMED_INVOICE_LINES_SQL


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def has_description() -> Column:
    return F.col("description").isNotNull() & (F.col("description") != F.lit(""))


def is_positive_sale(min_quantity: int = 0, min_unit_price: float = 0) -> Column:
    """quantity and unit_price strictly above the bounds; NULL fails."""
    return (F.col("quantity") > F.lit(min_quantity)) & (F.col("unit_price") > F.lit(min_unit_price))


def source_prefilter(loaded: DataFrame, keep_undescribed: bool = False) -> DataFrame:
    """Predicates on the loaded columns implied by the cleaning rules.

    Conformance wraps customer_id and unit_price in NaN handling, which hides
    them from Parquet filter pushdown.  These plain comparisons are implied by
    the rules (a NULL customer stays NULL; a price at or below 0 stays at or
    below 0 after rounding), so applying them before conformance drops only
    rows the profile drops anyway, and lets the reader skip them by row-group
    statistics.
    """
    cond = (
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > F.lit(0))
        & (F.col("unit_price") > F.lit(0.0))
    )
    if not keep_undescribed:
        cond = cond & has_description()
    return loaded.filter(cond)


def drop_anonymous(raw: DataFrame) -> DataFrame:
    return raw.filter(has_customer())


def drop_undescribed(raw: DataFrame) -> DataFrame:
    return raw.filter(has_description())


def keep_positive_sales(raw: DataFrame, min_quantity: int = 0, min_unit_price: float = 0) -> DataFrame:
    return raw.filter(is_positive_sale(min_quantity, min_unit_price))


def with_line_amount(df: DataFrame) -> DataFrame:
    """line_amount = quantity * unit_price, computed exactly, as a double."""
    return df.withColumn("line_amount", amount_dec().cast("double"))


def with_calendar_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_parts("invoice_ts"))


def with_day_name(df: DataFrame) -> DataFrame:
    """Full English weekday name, Sunday to Saturday; NULL without a time."""
    return df.withColumn("day_name", F.date_format(F.col("invoice_ts"), "EEEE"))


def with_category(lines: DataFrame, pattern: str = CATEGORY_PATTERN) -> DataFrame:
    """Adds the category (leading capitals of the stock code) and drops
    lines that have none (codes starting with a digit or lower case)."""
    return lines.withColumn("category", category("stock_code", pattern)).filter(F.col("category").isNotNull())


def with_year_month(df: DataFrame) -> DataFrame:
    """Adds the 'yyyy-MM' month label."""
    return df.withColumn("year_month", year_month("invoice_ts"))


def normalize_description(df: DataFrame) -> DataFrame:
    return df.withColumn("description", title_case("description"))


def clean_lines(
    raw: DataFrame, min_quantity: int = 0, min_unit_price: float = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Full cleaning profile; one row per clean line, 15 columns and those of
    ``raw`` named in ``keep``."""
    return (
        raw.filter(has_customer() & has_description() & is_positive_sale(min_quantity, min_unit_price))
        .transform(normalize_description)
        .transform(with_line_amount)
        .transform(with_calendar_parts)
        .select(*CLEAN_COLUMNS, *keep)
    )


def clean_lines_light(raw: DataFrame, min_quantity: int = 0, min_unit_price: float = 0) -> DataFrame:
    """Light cleaning profile; one row per light line, 9 columns."""
    return (
        raw.filter(has_customer() & is_positive_sale(min_quantity, min_unit_price))
        .transform(with_line_amount)
        .select(*LIGHT_COLUMNS)
    )


def cleaning_funnel(raw: DataFrame, min_quantity: int = 0, min_unit_price: float = 0) -> DataFrame:
    """Rows surviving each successive rule of the full profile, and rows kept
    and removed by the light profile.  One scan, one global aggregate."""
    cust = has_customer()
    desc = cust & has_description()
    pos = is_positive_sale(min_quantity, min_unit_price)
    return raw.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(cust).alias("after_customer"),
        F.count_if(desc).alias("after_description"),
        F.count_if(desc & pos).alias("after_positive"),
        F.count_if(cust & pos).alias("light_rows"),
    ).withColumn("light_removed", F.col("initial_rows") - F.col("light_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

AMOUNT_SQL = "CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,4))"

TITLE_CASE_SQL = (
    "array_to_string([upper(w[1]) || lower(w[2:]) "
    "for w in string_split(trim(description, ' '), ' ')], ' ')"
)

# Common table expressions ``conformed``, ``clean`` and ``light``; each
# reference query starts with ``WITH`` + this text.
LINES_CTE_SQL = f"""
conformed AS ({CONFORMED_INVOICE_LINES_SQL}),
clean AS (
  SELECT invoice_no, stock_code, {TITLE_CASE_SQL} AS description, quantity, invoice_ts,
         unit_price, customer_id, country,
         CAST({AMOUNT_SQL} AS DOUBLE) AS line_amount,
         CAST(year(invoice_ts) AS INTEGER) AS year,
         CAST(month(invoice_ts) AS INTEGER) AS month,
         CAST(dayofweek(invoice_ts) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(invoice_ts) AS INTEGER) AS hour,
         CAST(invoice_ts AS DATE) AS invoice_date,
         dayname(invoice_ts) AS day_name
  FROM conformed
  WHERE customer_id IS NOT NULL AND description IS NOT NULL AND description <> ''
    AND quantity > 0 AND unit_price > 0
),
light AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
         customer_id, country, CAST({AMOUNT_SQL} AS DOUBLE) AS line_amount
  FROM conformed
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)"""

CLEAN_LINES_SQL = f"WITH {LINES_CTE_SQL}\nSELECT * FROM clean"

CLEAN_LINES_LIGHT_SQL = f"WITH {LINES_CTE_SQL}\nSELECT * FROM light"

CLEANING_FUNNEL_SQL = f"""WITH {LINES_CTE_SQL}
SELECT count(*) AS initial_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL) AS after_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND description IS NOT NULL
                        AND description <> '') AS after_description,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND description IS NOT NULL
                        AND description <> '' AND quantity > 0 AND unit_price > 0) AS after_positive,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0) AS light_rows,
       count(*) - count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0
                                   AND unit_price > 0) AS light_removed
FROM conformed"""
