"""Sales by country: per country, per country and month, the top markets
and the lead of the first market over the second.

Country texts are compared exactly ('germany' and 'Germany' are two rows)
and NULL is its own country.  One country may hold half of all lines; the
partial aggregation inside each task keeps its shuffle to one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec, exact_mean
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL
from shopledger.operators.customers import customer_country_rows
from shopledger.operators.ranking import top_n


def country_rows(pairs: DataFrame) -> DataFrame:
    """Exact revenue, lines, customers and mean line value per country, from
    the (customer, country) pairs of :func:`customer_country_rows`."""
    spent, n = F.sum("_spent"), F.sum("_lines")
    return pairs.groupBy("country").agg(
        spent.alias("_revenue"),
        n.alias("order_count"),
        F.count("customer_id").alias("unique_customers"),
        exact_mean(spent, n).alias("avg_order_value"),
    )


def country_analysis(lines: DataFrame) -> DataFrame:
    """Revenue, lines, customers and mean line value per country."""
    return countries_from_pairs(customer_country_rows(lines))


def countries_from_pairs(pairs: DataFrame) -> DataFrame:
    """country_analysis from :func:`customer_country_rows`."""
    return country_rows(pairs).select(
        "country",
        F.col("_revenue").cast("double").alias("total_revenue"),
        "order_count",
        "unique_customers",
        "avg_order_value",
    )


def country_monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, lines and active customers per (country, year, month)."""
    return lines.groupBy("country", "year", "month").agg(
        F.sum(amount_dec()).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def _ranked_countries(rows: DataFrame, n: int) -> DataFrame:
    return top_n(rows, n, [F.col("_revenue").desc(), F.col("country").asc_nulls_last()])


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most revenue (NULL country included)."""
    return rank_countries(customer_country_rows(lines), n)


def rank_countries(pairs: DataFrame, n: int = 10) -> DataFrame:
    """top_countries from :func:`customer_country_rows`."""
    return _ranked_countries(country_rows(pairs), n).select(
        "rank", "country", F.col("_revenue").cast("double").alias("total_revenue"), "unique_customers"
    )


def top_countries_light(light: DataFrame, n: int = 10) -> DataFrame:
    """Top markets over light lines; lines without a country are left out."""
    rows = (
        light.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum(amount_dec()).alias("_revenue"), F.count_distinct("customer_id").alias("unique_customers"))
    )
    return _ranked_countries(rows, n).select(
        "rank", "country", F.col("_revenue").cast("double").alias("total_revenue"), "unique_customers"
    )


def market_gap(lines: DataFrame) -> DataFrame:
    """Revenue lead of the first market over the second; no row when there
    are fewer than two countries.  Works on the two ranked rows only."""
    two = _ranked_countries(country_rows(customer_country_rows(lines)), 2)
    return (
        two.agg(
            F.max_by("country", F.when(F.col("rank") == 1, F.lit(1))).alias("top_country"),
            F.max_by("country", F.when(F.col("rank") == 2, F.lit(1))).alias("second_country"),
            F.sum(F.when(F.col("rank") == 1, F.col("_revenue"))).alias("_first"),
            F.sum(F.when(F.col("rank") == 2, F.col("_revenue"))).alias("_second"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") == 2)
        .select("top_country", "second_country", (F.col("_first") - F.col("_second")).cast("double").alias("revenue_gap"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

_COUNTRIES_CTE = f"""WITH {LINES_CTE_SQL},
c AS (SELECT country, sum({AMOUNT_SQL}) AS revenue, count(*) AS order_count,
             count(DISTINCT customer_id) AS unique_customers,
             CAST(sum({AMOUNT_SQL}) AS DOUBLE) / count(*) AS avg_order_value
      FROM clean GROUP BY country),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, country ASC NULLS LAST) AS rn FROM c)"""

COUNTRY_ANALYSIS_SQL = f"""{_COUNTRIES_CTE}
SELECT country, CAST(revenue AS DOUBLE) AS total_revenue, order_count, unique_customers, avg_order_value
FROM c"""

COUNTRY_MONTHLY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT country, year, month, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY country, year, month"""

TOP_COUNTRIES_SQL = f"""{_COUNTRIES_CTE}
SELECT CAST(rn AS INTEGER) AS rank, country, CAST(revenue AS DOUBLE) AS total_revenue, unique_customers
FROM r WHERE rn <= 10"""

TOP_COUNTRIES_LIGHT_SQL = f"""WITH {LINES_CTE_SQL},
c AS (SELECT country, sum({AMOUNT_SQL}) AS revenue, count(DISTINCT customer_id) AS unique_customers
      FROM light WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country,
       CAST(revenue AS DOUBLE) AS total_revenue, unique_customers
FROM c ORDER BY rank LIMIT 10"""

MARKET_GAP_SQL = f"""{_COUNTRIES_CTE}
SELECT max(country) FILTER (WHERE rn = 1) AS top_country,
       max(country) FILTER (WHERE rn = 2) AS second_country,
       CAST(sum(revenue) FILTER (WHERE rn = 1) - sum(revenue) FILTER (WHERE rn = 2) AS DOUBLE) AS revenue_gap
FROM r WHERE rn <= 2
HAVING count(*) = 2"""
