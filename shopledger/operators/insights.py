"""Derived insights: the winner of each main ranking in one row.

Each winner is the rank-1 row of its top-n (a ``TakeOrderedAndProject`` with
n = 1).  The four one-row results are stacked with ``unionByName`` and folded
into one row by a global aggregate; no join is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL
from shopledger.operators.customers import rank_spenders
from shopledger.operators.geography import rank_countries
from shopledger.operators.products import rank_by_revenue
from shopledger.operators.temporal import rank_hours

LEADER_FIELDS = {
    "top_customer_spent": T.DoubleType(),
    "top_product": T.StringType(),
    "top_product_revenue": T.DoubleType(),
    "top_country": T.StringType(),
    "top_country_revenue": T.DoubleType(),
    "top_country_customers": T.LongType(),
    "peak_hour": T.IntegerType(),
}


def _as_leader_row(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    cols = []
    for name, dtype in LEADER_FIELDS.items():
        src = F.col(mapping[name]) if name in mapping else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    cols.append(F.lit(1).alias("_part"))
    return df.select(*cols)


def leaders(summaries: dict[str, DataFrame]) -> DataFrame:
    """Top customer spend, top product and its revenue, top country with its
    revenue and customers, and the peak hour, from the summary tables of
    :func:`shopledger.plans.runs.summaries`.  No row on empty input."""
    parts = [
        _as_leader_row(rank_spenders(summaries["customers"], 1), {"top_customer_spent": "total_spent"}),
        _as_leader_row(
            rank_by_revenue(summaries["products"], 1), {"top_product": "description", "top_product_revenue": "total_revenue"}
        ),
        _as_leader_row(
            rank_countries(summaries["customer_countries"], 1),
            {
                "top_country": "country",
                "top_country_revenue": "total_revenue",
                "top_country_customers": "unique_customers",
            },
        ),
        _as_leader_row(rank_hours(summaries["hours"], 1), {"peak_hour": "hour"}),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.agg(*[F.max(c).alias(c) for c in LEADER_FIELDS], F.count(F.lit(1)).alias("_parts"))
        .filter(F.col("_parts") > 0)
        .select(*LEADER_FIELDS)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

LEADERS_SQL = f"""WITH {LINES_CTE_SQL},
cust AS (SELECT customer_id, sum({AMOUNT_SQL}) AS spent FROM clean GROUP BY customer_id),
prod AS (SELECT stock_code, description, sum({AMOUNT_SQL}) AS revenue FROM clean
         GROUP BY stock_code, description),
ctry AS (SELECT country, sum({AMOUNT_SQL}) AS revenue, count(DISTINCT customer_id) AS customers
         FROM clean GROUP BY country),
hr AS (SELECT hour, count(*) AS n FROM clean GROUP BY hour)
SELECT (SELECT CAST(spent AS DOUBLE) FROM cust ORDER BY spent DESC, customer_id LIMIT 1) AS top_customer_spent,
       (SELECT description FROM prod ORDER BY revenue DESC, stock_code NULLS LAST, description NULLS LAST
        LIMIT 1) AS top_product,
       (SELECT CAST(revenue AS DOUBLE) FROM prod ORDER BY revenue DESC, stock_code NULLS LAST,
        description NULLS LAST LIMIT 1) AS top_product_revenue,
       (SELECT country FROM ctry ORDER BY revenue DESC, country NULLS LAST LIMIT 1) AS top_country,
       (SELECT CAST(revenue AS DOUBLE) FROM ctry ORDER BY revenue DESC, country NULLS LAST LIMIT 1)
           AS top_country_revenue,
       (SELECT customers FROM ctry ORDER BY revenue DESC, country NULLS LAST LIMIT 1) AS top_country_customers,
       (SELECT hour FROM hr ORDER BY n DESC, hour NULLS LAST LIMIT 1) AS peak_hour
FROM (SELECT count(*) AS n FROM clean) t WHERE n > 0"""
