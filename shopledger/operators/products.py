"""Product analyses: sales per (code, name), categories, best sellers and
the monthly trend per product.

Products group on code and cleaned name together (a code sold under two
names gives two rows), except in :func:`product_monthly_sales`, which groups
on the code alone.  Rankings compare exact (decimal) revenue and break ties
on the grouping keys, so they are repeatable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL, with_category
from shopledger.operators.ranking import top_n


def product_rows(lines: DataFrame) -> DataFrame:
    """One row per (stock_code, description) with the exact revenue
    ``_revenue`` (decimal), units and lines; the input of the rankings."""
    return _rows_by(lines, "stock_code", "description")


def _rows_by(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum(amount_dec()).alias("_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.count(F.lit(1)).alias("order_count"),
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Revenue, units and lines per (stock_code, description)."""
    return product_rows(lines).select(
        "stock_code",
        "description",
        F.col("_revenue").cast("double").alias("total_revenue"),
        "total_quantity",
        "order_count",
    )


_PRODUCT_COLUMNS = ("rank", "stock_code", "description", "total_revenue", "total_quantity", "order_count")


def _keys_asc():
    return [F.col("stock_code").asc_nulls_last(), F.col("description").asc_nulls_last()]


def top_products_by_revenue(lines: DataFrame, n: int = 20) -> DataFrame:
    return rank_by_revenue(product_rows(lines), n)


def top_products_by_quantity(lines: DataFrame, n: int = 20) -> DataFrame:
    return rank_by_quantity(product_rows(lines), n)


def rank_by_revenue(rows: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` of :func:`product_rows` by exact revenue."""
    ranked = top_n(rows, n, [F.col("_revenue").desc(), *_keys_asc()])
    return ranked.withColumn("total_revenue", F.col("_revenue").cast("double")).select(*_PRODUCT_COLUMNS)


def rank_by_quantity(rows: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` of :func:`product_rows` by units."""
    ranked = top_n(rows, n, [F.col("total_quantity").desc(), *_keys_asc()])
    return ranked.withColumn("total_revenue", F.col("_revenue").cast("double")).select(*_PRODUCT_COLUMNS)


def top_products_revenue(lines: DataFrame, n: int = 3) -> DataFrame:
    """Combined revenue of the top ``n`` products; 0 when there are none."""
    ranked = top_n(product_rows(lines), n, [F.col("_revenue").desc(), *_keys_asc()])
    return ranked.agg(F.coalesce(F.sum("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"))


def light_product_rows(light: DataFrame) -> DataFrame:
    """Units and exact revenue per stock code and raw name of light lines."""
    return light.groupBy("stock_code", "description").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.sum(amount_dec()).alias("_revenue"),
    )


def top_products_by_quantity_light(light: DataFrame, n: int = 10) -> DataFrame:
    """Best sellers by units over light lines; raw names, so case and space
    variants are separate; lines with a NULL code or name are left out."""
    return rank_light_products(light_product_rows(light), n)


def rank_light_products(rows: DataFrame, n: int = 10) -> DataFrame:
    """top_products_by_quantity_light from :func:`light_product_rows`."""
    named = rows.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    ranked = top_n(named, n, [F.col("total_quantity").desc(), F.col("stock_code").asc(), F.col("description").asc()])
    return ranked.select(
        "rank", "stock_code", "description", "total_quantity", F.col("_revenue").cast("double").alias("total_revenue")
    )


def top_descriptions(light: DataFrame, n: int = 10) -> DataFrame:
    """Units per exact raw description (codes merge), NULL names left out."""
    return rank_descriptions(light_product_rows(light), n)


def rank_descriptions(rows: DataFrame, n: int = 10) -> DataFrame:
    """top_descriptions from :func:`light_product_rows`."""
    names = (
        rows.filter(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.sum("total_quantity").alias("total_quantity"))
    )
    return top_n(names, n, [F.col("total_quantity").desc(), F.col("description").asc()])


def category_analysis(lines: DataFrame) -> DataFrame:
    """Sales per category (leading capitals of the code); lines without a
    category are left out, so revenues need not add up to the total."""
    return categories_from_rows(_rows_by(lines, "stock_code"))


def categories_from_rows(rows: DataFrame) -> DataFrame:
    """category_analysis from :func:`product_rows`, or such rows by stock code alone."""
    return (
        with_category(rows)
        .groupBy("category")
        .agg(
            F.sum("_revenue").cast("double").alias("total_revenue"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("stock_code").alias("unique_products"),
        )
    )


def product_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per (stock_code, year, month); names are ignored."""
    return lines.groupBy("stock_code", "year", "month").agg(
        F.sum(amount_dec()).cast("double").alias("total_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

_PRODUCTS_CTE = f"""WITH {LINES_CTE_SQL},
p AS (SELECT stock_code, description, sum({AMOUNT_SQL}) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_count
      FROM clean GROUP BY stock_code, description)"""

PRODUCT_SALES_SQL = f"""{_PRODUCTS_CTE}
SELECT stock_code, description, CAST(revenue AS DOUBLE) AS total_revenue, total_quantity, order_count
FROM p"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_PRODUCTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC NULLS LAST,
                               description ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, description, CAST(revenue AS DOUBLE) AS total_revenue, total_quantity, order_count
FROM p ORDER BY rank LIMIT 20"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""{_PRODUCTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code ASC NULLS LAST,
                               description ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, description, CAST(revenue AS DOUBLE) AS total_revenue, total_quantity, order_count
FROM p ORDER BY rank LIMIT 20"""

TOP_PRODUCTS_REVENUE_SQL = f"""{_PRODUCTS_CTE},
t AS (SELECT revenue FROM p ORDER BY revenue DESC, stock_code ASC NULLS LAST,
                                     description ASC NULLS LAST LIMIT 3)
SELECT coalesce(CAST(sum(revenue) AS DOUBLE), 0) AS total_revenue FROM t"""

TOP_PRODUCTS_BY_QUANTITY_LIGHT_SQL = f"""WITH {LINES_CTE_SQL},
p AS (SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             sum({AMOUNT_SQL}) AS revenue
      FROM light WHERE stock_code IS NOT NULL AND description IS NOT NULL
      GROUP BY stock_code, description)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code, description) AS INTEGER) AS rank,
       stock_code, description, total_quantity, CAST(revenue AS DOUBLE) AS total_revenue
FROM p ORDER BY rank LIMIT 10"""

TOP_DESCRIPTIONS_SQL = f"""WITH {LINES_CTE_SQL},
p AS (SELECT description, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM light WHERE description IS NOT NULL GROUP BY description)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, description) AS INTEGER) AS rank,
       description, total_quantity
FROM p ORDER BY rank LIMIT 10"""

CATEGORY_ANALYSIS_SQL = f"""WITH {LINES_CTE_SQL},
c AS (SELECT *, nullif(regexp_extract(stock_code, '^([A-Z]+)', 1), '') AS category FROM clean)
SELECT category, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_count,
       count(DISTINCT stock_code) AS unique_products
FROM c WHERE category IS NOT NULL GROUP BY category"""

PRODUCT_MONTHLY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT stock_code, year, month, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY stock_code, year, month"""
