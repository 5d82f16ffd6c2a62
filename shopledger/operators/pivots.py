"""Sales by every combination of country, category and month, subtotals included."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.calendar import year_month
from shopledger.functions.money import amount_dec
from shopledger.functions.text import category
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL

DIMENSIONS = {"by_country": "country", "by_category": "category", "by_month": "year_month"}


def sales_cube(lines: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct customers for all eight subsets of
    country, category and month.  The ``by_`` columns tell a subtotal from a row of
    missing values.

    Lines are summed up per customer within the finest level first.  These sums
    are dealt out by customer, so that each task counts its own customers, one
    subset at a time.
    """
    finest = lines.groupBy("country", category("stock_code").alias("category"), year_month().alias("year_month"), "customer_id").agg(
        F.sum(amount_dec()).alias("revenue"), F.sum(F.col("quantity").cast("bigint")).alias("units"), F.count(F.lit(1)).alias("lines")
    )
    by_customer = finest.repartition("customer_id")
    subsets = [kept for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS.values(), n)]
    return reduce(DataFrame.unionByName, [_subtotals(by_customer, kept) for kept in subsets])


def _subtotals(finest: DataFrame, kept: tuple[str, ...]) -> DataFrame:
    """The rows of :func:`sales_cube` that are split by the dimensions ``kept``."""
    sums = [F.sum(c).alias(c) for c in ("revenue", "units", "lines")]
    return (
        finest.groupBy(*kept, "customer_id")
        .agg(*sums)
        .groupBy(*kept)
        .agg(*sums, F.count("customer_id").alias("unique_customers"))
        .filter("lines > 0")
        .select(
            *(F.lit(c in kept).alias(by) for by, c in DIMENSIONS.items()),
            *(F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in DIMENSIONS.values()),
            F.col("revenue").cast("double").alias("total_revenue"),
            F.col("units").alias("total_quantity"),
            F.col("lines").alias("order_count"),
            "unique_customers",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

SALES_CUBE_SQL = f"""WITH {LINES_CTE_SQL},
l AS (SELECT *, nullif(regexp_extract(stock_code, '^([A-Z]+)', 1), '') AS category, strftime(invoice_ts, '%Y-%m') AS year_month FROM clean)
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(year_month) = 0 AS by_month,
       country, category, year_month, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM l GROUP BY CUBE (country, category, year_month) HAVING count(*) > 0"""
