"""Sales over time: hour of day, weekday, month, calendar date, the
weekday-by-hour grid, peak hours and the best weekday.

Every result groups on integer calendar columns that the cleaning profile
already derived; empty periods are not filled.  The groups are few (24 hours,
7 weekdays, a few hundred dates), and partial aggregation in each task means
a busy hour or day costs no more to shuffle than a quiet one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.calendar import weekday_name
from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL, with_year_month
from shopledger.operators.ranking import top_n


def hour_rows(lines: DataFrame) -> DataFrame:
    """Exact revenue ``_revenue`` and lines per weekday and hour: at most 169
    rows, from which the hourly and weekday results derive.  Weekdays get
    their names here, not line by line."""
    rows = lines.groupBy("day_of_week", "hour").agg(
        F.sum(amount_dec()).alias("_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return rows.withColumn("day_name", weekday_name("day_of_week"))


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Revenue and lines per hour of day (NULL hour for lines without a time)."""
    return hourly_from_rows(hour_rows(lines))


def hourly_from_rows(rows: DataFrame) -> DataFrame:
    """hourly_sales from :func:`hour_rows`."""
    return rows.groupBy("hour").agg(
        F.sum("_revenue").cast("double").alias("total_revenue"), F.sum("order_count").alias("order_count")
    )


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day_of_week", "day_name").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("order_count").alias("order_count")
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue and lines per weekday (not per date), Sunday = 1 first."""
    return daily_from_rows(hour_rows(lines))


def daily_from_rows(rows: DataFrame) -> DataFrame:
    """daily_sales from :func:`hour_rows`."""
    return _daily(rows).select(
        "day_of_week", "day_name", F.col("_revenue").cast("double").alias("total_revenue"), "order_count"
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, lines and active customers per calendar month."""
    return lines.groupBy("year", "month").agg(
        F.sum(amount_dec()).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def monthly_trend(light: DataFrame) -> DataFrame:
    """Monthly revenue and active customers over light lines, keyed by a
    'yyyy-MM' label; lines without a time are left out."""
    return (
        with_year_month(light.filter(F.col("invoice_ts").isNotNull()))
        .groupBy("year_month")
        .agg(
            F.sum(amount_dec()).cast("double").alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Revenue and lines per (weekday, hour), the grid behind a heat map."""
    return (
        lines.filter(F.col("invoice_ts").isNotNull())
        .groupBy("day_of_week", "hour")
        .agg(
            F.sum(amount_dec()).cast("double").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def calendar_daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue, lines, invoices and customers per calendar date; a late
    line counts on its own invoice date."""
    return (
        lines.filter(F.col("invoice_ts").isNotNull())
        .groupBy("invoice_date")
        .agg(
            F.sum(amount_dec()).cast("double").alias("total_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("invoice_no").alias("invoice_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def peak_hours(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest hours by number of lines; ties by hour, NULL last."""
    return rank_hours(hour_rows(lines), n)


def rank_hours(rows: DataFrame, n: int = 5) -> DataFrame:
    """peak_hours from :func:`hour_rows`."""
    return top_n(hourly_from_rows(rows), n, [F.col("order_count").desc(), F.col("hour").asc_nulls_last()])


def best_sales_day(lines: DataFrame) -> DataFrame:
    """The weekday with the most (exact) revenue; the earliest weekday wins
    a tie.  No row on empty input."""
    days = _daily(hour_rows(lines)).filter(F.col("day_of_week").isNotNull())
    best = days.orderBy(F.col("_revenue").desc(), F.col("day_of_week").asc()).limit(1)
    return best.select("day_of_week", "day_name", F.col("_revenue").cast("double").alias("total_revenue"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

HOURLY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT hour, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count
FROM clean GROUP BY hour"""

DAILY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT day_of_week, day_name, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count
FROM clean GROUP BY day_of_week, day_name"""

MONTHLY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT year, month, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY year, month"""

MONTHLY_TREND_SQL = f"""WITH {LINES_CTE_SQL}
SELECT strftime(invoice_ts, '%Y-%m') AS year_month, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM light WHERE invoice_ts IS NOT NULL GROUP BY 1"""

WEEKDAY_HOUR_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT day_of_week, hour, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY day_of_week, hour"""

CALENDAR_DAILY_SALES_SQL = f"""WITH {LINES_CTE_SQL}
SELECT invoice_date, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count,
       count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS unique_customers
FROM clean WHERE invoice_ts IS NOT NULL GROUP BY invoice_date"""

PEAK_HOURS_SQL = f"""WITH {LINES_CTE_SQL},
h AS (SELECT hour, CAST(sum({AMOUNT_SQL}) AS DOUBLE) AS total_revenue, count(*) AS order_count
      FROM clean GROUP BY hour)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, hour ASC NULLS LAST) AS INTEGER) AS rank,
       hour, total_revenue, order_count
FROM h ORDER BY rank LIMIT 5"""

BEST_SALES_DAY_SQL = f"""WITH {LINES_CTE_SQL},
d AS (SELECT day_of_week, day_name, sum({AMOUNT_SQL}) AS revenue
      FROM clean WHERE day_of_week IS NOT NULL GROUP BY day_of_week, day_name)
SELECT day_of_week, day_name, CAST(revenue AS DOUBLE) AS total_revenue
FROM d ORDER BY revenue DESC, day_of_week ASC LIMIT 1"""
