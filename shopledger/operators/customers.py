"""Customer analyses: lifetime value, value segments, purchase-frequency
classes, their summaries and shares, the spend histogram and top spenders.

All per-customer results come from one ``groupBy("customer_id")``.  Spark
aggregates partially inside each task before the shuffle, so a customer
holding a large share of all lines (a wholesale account) arrives at its
reducer as one partial row per task, not as its raw lines; the distinct
product count is first de-duplicated on (customer, product) pairs, which
spreads that customer's products over all reducers.  Second-level summaries
run over the per-customer rows, which are orders of magnitude fewer.

Spend is summed and compared as decimal, so a spend of exactly 1000.00 is
'High Value' whatever the summing order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.calendar import lifespan_days
from shopledger.functions.money import amount_dec, exact_mean
from shopledger.operators.cleaning import AMOUNT_SQL, LINES_CTE_SQL
from shopledger.operators.ranking import top_n

HIGH_VALUE = 1000
MEDIUM_VALUE = 100
OCCASIONAL_MAX = 5
REGULAR_MAX = 20

CUSTOMER_STATS_COLUMNS = (
    "customer_id",
    "total_spent",
    "order_count",
    "unique_products",
    "avg_order_value",
    "first_purchase",
    "last_purchase",
)


def customer_rows(lines: DataFrame, with_countries: bool = False) -> DataFrame:
    """One row per customer with the exact spend ``_spent`` (decimal) and
    every per-customer measure the analyses below need.  Orders of magnitude
    smaller than the lines, so a run can store it once and derive segments,
    classes and their summaries from it."""
    spent = F.sum(amount_dec())
    n = F.count(F.lit(1))
    aggs = [
        spent.alias("_spent"),
        F.count("invoice_no").alias("order_count"),
        F.count_distinct("stock_code").alias("unique_products"),
        exact_mean(spent, n).alias("avg_order_value"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    ]
    if with_countries:
        aggs.append(F.count_distinct("country").alias("country_count"))
    return (
        lines.groupBy("customer_id")
        .agg(*aggs)
        .withColumn("total_spent", F.col("_spent").cast("double"))
        .withColumn("purchase_count", F.col("order_count"))
    )


def customer_month_rows(lines: DataFrame) -> DataFrame:
    """One row per customer, country and calendar month with exact sums and the
    distinct ``codes`` bought: what :func:`customers_from_months` and
    :func:`customer_countries_from_months` add up.

    Nearly every line is another product of its customer, so summing up before
    the shuffle would only fill each task's memory.  The lines are dealt out by
    customer and month instead; the month spreads a wholesale customer over
    many tasks."""
    month = F.trunc("invoice_ts", "month").alias("month")
    numbered = F.col("invoice_no").isNotNull().alias("numbered")
    bought = lines.select("customer_id", "country", month, "stock_code", "quantity", "unit_price", "invoice_ts", numbered)
    return (
        bought.repartition("customer_id", "month")
        .groupBy("customer_id", "country", "month")
        .agg(
            F.sum(amount_dec()).alias("_spent"),
            F.count(F.lit(1)).alias("_lines"),
            F.count_if("numbered").alias("order_count"),
            F.collect_set("stock_code").alias("codes"),
            F.min("invoice_ts").alias("first_purchase"),
            F.max("invoice_ts").alias("last_purchase"),
        )
    )


def _figures_from_months() -> list[Column]:
    spent, n = F.sum("_spent"), F.sum("_lines")
    products = F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("bigint")
    return [
        spent.alias("_spent"),
        n.alias("_lines"),
        F.sum("order_count").alias("order_count"),
        products.alias("unique_products"),
        exact_mean(spent, n).alias("avg_order_value"),
    ]


def customers_from_months(months: DataFrame) -> DataFrame:
    """:func:`customer_rows` from :func:`customer_month_rows`."""
    first, last = F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")
    rows = months.groupBy("customer_id").agg(*_figures_from_months(), first, last).drop("_lines")
    return rows.withColumn("total_spent", F.col("_spent").cast("double")).withColumn("purchase_count", F.col("order_count"))


def customer_countries_from_months(months: DataFrame) -> DataFrame:
    """:func:`customer_country_rows` from :func:`customer_month_rows`."""
    return months.groupBy("customer_id", "country").agg(*_figures_from_months())


def segment_label(spent: Column, high: float = HIGH_VALUE, medium: float = MEDIUM_VALUE) -> Column:
    return (
        F.when(spent >= F.lit(high), F.lit("High Value"))
        .when(spent >= F.lit(medium), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def customer_type_label(
    purchases: Column, occasional_max: int = OCCASIONAL_MAX, regular_max: int = REGULAR_MAX
) -> Column:
    """1 'One-time'; 2..occasional_max 'Occasional'; up to regular_max
    'Regular'; anything else (including 0) 'Frequent'."""
    return (
        F.when(purchases == 1, F.lit("One-time"))
        .when(purchases.between(2, occasional_max), F.lit("Occasional"))
        .when(purchases.between(occasional_max + 1, regular_max), F.lit("Regular"))
        .otherwise(F.lit("Frequent"))
    )


def customer_stats(lines: DataFrame) -> DataFrame:
    """Lifetime value per customer.  An 'order' is a line with an invoice
    number; avg_order_value is the mean line amount."""
    return customer_rows(lines).select(*CUSTOMER_STATS_COLUMNS)


def customer_segments(lines: DataFrame, high: float = HIGH_VALUE, medium: float = MEDIUM_VALUE) -> DataFrame:
    """customer_stats plus the value segment by exact spend."""
    return segments_from_rows(customers_from_months(customer_month_rows(lines)), high, medium)


def segments_from_rows(rows: DataFrame, high: float = HIGH_VALUE, medium: float = MEDIUM_VALUE) -> DataFrame:
    """customer_segments from :func:`customer_rows`."""
    return rows.withColumn("segment", segment_label(F.col("_spent"), high, medium)).select(
        *CUSTOMER_STATS_COLUMNS, "segment"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size and means per segment; avg_order_value is the unweighted mean
    of the customers' mean line values.  Empty segments have no row."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean(F.sum(F.col("total_spent").cast("decimal(38,4)")), F.count(F.lit(1))).alias("avg_spent"),
        exact_mean(F.sum("order_count"), F.count(F.lit(1))).alias("avg_orders"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )


def _shares(summary: DataFrame, key: str) -> DataFrame:
    """Each row's percentage of all customers.  The window spans the
    summary rows only (at most four labels), never the lines."""
    total = F.sum("customer_count").over(Window.partitionBy())
    return summary.select(
        key,
        "customer_count",
        (F.lit(100.0) * F.col("customer_count") / total).alias("customer_pct"),
    )


def segment_shares(summary: DataFrame) -> DataFrame:
    return _shares(summary, "segment")


def customer_retention(
    lines: DataFrame, occasional_max: int = OCCASIONAL_MAX, regular_max: int = REGULAR_MAX
) -> DataFrame:
    """Purchase-frequency class per customer.  purchase_count counts lines
    with an invoice number (lines, not invoices); the lifespan counts
    calendar dates between the first and last purchase."""
    return retention_from_rows(customer_rows(lines), occasional_max, regular_max)


def retention_from_rows(
    rows: DataFrame, occasional_max: int = OCCASIONAL_MAX, regular_max: int = REGULAR_MAX
) -> DataFrame:
    """customer_retention from :func:`customer_rows`."""
    return rows.select(
        "customer_id",
        "purchase_count",
        "first_purchase",
        "last_purchase",
        lifespan_days(F.col("first_purchase"), F.col("last_purchase")).alias("customer_lifespan_days"),
        customer_type_label(F.col("purchase_count"), occasional_max, regular_max).alias("customer_type"),
    )


def retention_summary(retention: DataFrame) -> DataFrame:
    """Size, mean purchases and mean lifespan (NULLs ignored) per class."""
    return retention.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean(F.sum("purchase_count"), F.count(F.lit(1))).alias("avg_purchases"),
        exact_mean(F.sum("customer_lifespan_days"), F.count("customer_lifespan_days")).alias("avg_lifespan_days"),
    )


def retention_shares(summary: DataFrame) -> DataFrame:
    return _shares(summary, "customer_type")


def customer_profile(
    lines: DataFrame,
    high: float = HIGH_VALUE,
    medium: float = MEDIUM_VALUE,
    occasional_max: int = OCCASIONAL_MAX,
    regular_max: int = REGULAR_MAX,
) -> DataFrame:
    """Segment, frequency class, spend, lines, lifespan and number of
    countries per customer, from the same single aggregation (no join)."""
    rows = customer_rows(lines, with_countries=True)
    return rows.select(
        "customer_id",
        "total_spent",
        "order_count",
        "unique_products",
        segment_label(F.col("_spent"), high, medium).alias("segment"),
        "purchase_count",
        customer_type_label(F.col("purchase_count"), occasional_max, regular_max).alias("customer_type"),
        "first_purchase",
        "last_purchase",
        lifespan_days(F.col("first_purchase"), F.col("last_purchase")).alias("customer_lifespan_days"),
        "country_count",
    )


def segment_retention_matrix(lines: DataFrame, high: float = HIGH_VALUE, medium: float = MEDIUM_VALUE) -> DataFrame:
    """Customers and spend per (segment, customer_type) cell that has any."""
    rows = customer_rows(lines)
    return (
        rows.select(
            segment_label(F.col("_spent"), high, medium).alias("segment"),
            customer_type_label(F.col("purchase_count")).alias("customer_type"),
            "_spent",
        )
        .groupBy("segment", "customer_type")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("_spent").cast("double").alias("total_spent"))
    )


def high_value_share(lines: DataFrame, high: float = HIGH_VALUE) -> DataFrame:
    """Percentage of customers labelled 'High Value'; 0 without customers."""
    rows = customer_rows(lines)
    return rows.agg(
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.count_if(F.col("_spent") >= F.lit(high)), F.count(F.lit(1))),
            F.lit(0.0),
        ).alias("high_value_pct")
    )


def spend_histogram(light: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of spend per customer, empty bins kept.

    Bounds lo and hi are the smallest and largest spend (widened by 0.5 each
    way when equal); a customer falls in floor((spend - lo) / w), the maximum
    in the last bin.  Bin numbers are computed in integer ten-thousandths so
    the comparison is exact.  lo and hi enter as one scalar subquery (a
    one-row aggregate, computed once and reused), and bins come from a
    ``range`` left-joined to the counts, which hold at most ``bins`` rows.
    """
    return histogram_from_rows(light_customer_rows(light), bins)


def histogram_from_rows(rows: DataFrame, bins: int = 50) -> DataFrame:
    """spend_histogram from :func:`light_customer_rows`."""
    units = (F.col("_spent") * F.lit(10000)).cast("bigint")
    spend_units = rows.select(units.alias("u"))
    bounds = spend_units.select(F.struct(F.min("u").alias("lo"), F.max("u").alias("hi"))).scalar()
    lo_u = bounds.getField("lo")
    hi_u = bounds.getField("hi")
    same = lo_u == hi_u
    lo = F.when(same, lo_u - F.lit(5000)).otherwise(lo_u)
    hi = F.when(same, hi_u + F.lit(5000)).otherwise(hi_u)
    bin_of = F.expr(f"least(cast(u - lo as decimal(38, 0)) * {int(bins)} div cast(hi - lo as decimal(38, 0)), {int(bins) - 1})").cast("int")
    counts = (
        spend_units.withColumns({"lo": lo, "hi": hi})
        .groupBy(bin_of.alias("bin"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    lo_d = lo.cast("double") / F.lit(10000.0)
    width = (hi - lo).cast("double") / F.lit(10000.0) / F.lit(float(bins))
    grid = rows.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    has_customers = lo_u.isNotNull()
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .filter(has_customers)
        .select(
            "bin",
            (lo_d + F.col("bin") * width).alias("bin_start"),
            (lo_d + (F.col("bin") + F.lit(1)) * width).alias("bin_end"),
            F.coalesce(F.col("customer_count"), F.lit(0).cast("bigint")).alias("customer_count"),
        )
    )


def customer_country_rows(lines: DataFrame) -> DataFrame:
    """One row per (customer, country) pair with the exact spend ``_spent``
    and its lines; the input of the customer and country rankings."""
    spent, n = F.sum(amount_dec()), F.count(F.lit(1))
    return lines.groupBy("customer_id", "country").agg(
        spent.alias("_spent"),
        n.alias("_lines"),
        F.count("invoice_no").alias("order_count"),
        F.count_distinct("stock_code").alias("unique_products"),
        exact_mean(spent, n).alias("avg_order_value"),
    )


def top_customers(lines: DataFrame, n: int = 20) -> DataFrame:
    """Top spend per (customer, country) pair; ties by customer then
    country ascending, NULLs last."""
    return rank_customers(customer_countries_from_months(customer_month_rows(lines)), n)


def rank_customers(rows: DataFrame, n: int = 20) -> DataFrame:
    """top_customers from :func:`customer_country_rows`."""
    order = [F.col("_spent").desc(), F.col("customer_id").asc_nulls_last(), F.col("country").asc_nulls_last()]
    ranked = top_n(rows, n, order)
    return ranked.select(
        "rank",
        "customer_id",
        "country",
        F.col("_spent").cast("double").alias("total_spent"),
        "order_count",
        "unique_products",
        "avg_order_value",
    )


def top_spenders(lines: DataFrame, n: int = 10) -> DataFrame:
    """Top spend per customer across all countries."""
    return rank_spenders(customers_from_months(customer_month_rows(lines)), n)


def rank_spenders(rows: DataFrame, n: int = 10) -> DataFrame:
    """top_spenders from :func:`customer_rows`."""
    order = [F.col("_spent").desc(), F.col("customer_id").asc_nulls_last()]
    return top_n(rows, n, order).select(
        "rank", "customer_id", "total_spent", "order_count", "unique_products", "avg_order_value"
    )


def light_customer_rows(light: DataFrame) -> DataFrame:
    """One row per customer of light lines: exact spend ``_spent``, distinct
    invoices (real orders, not lines) and units."""
    return light.groupBy("customer_id").agg(
        F.sum(amount_dec()).alias("_spent"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
    )


def top_spenders_with_invoices(light: DataFrame, n: int = 10) -> DataFrame:
    """Top spend per customer over light lines with distinct invoices and units."""
    return rank_spenders_with_invoices(light_customer_rows(light), n)


def rank_spenders_with_invoices(rows: DataFrame, n: int = 10) -> DataFrame:
    """top_spenders_with_invoices from :func:`light_customer_rows`."""
    order = [F.col("_spent").desc(), F.col("customer_id").asc_nulls_last()]
    return top_n(rows, n, order).select(
        "rank",
        "customer_id",
        F.col("_spent").cast("double").alias("total_spent"),
        "invoice_count",
        "total_quantity",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

_CUSTOMER_ROWS_SQL = f"""
cust AS (
  SELECT customer_id,
         sum({AMOUNT_SQL}) AS spent,
         count(invoice_no) AS order_count,
         count(DISTINCT stock_code) AS unique_products,
         CAST(sum({AMOUNT_SQL}) AS DOUBLE) / count(*) AS avg_order_value,
         min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
         count(DISTINCT country) AS country_count
  FROM clean GROUP BY customer_id
),
labelled AS (
  SELECT *, CAST(spent AS DOUBLE) AS total_spent,
         CASE WHEN spent >= 1000 THEN 'High Value' WHEN spent >= 100 THEN 'Medium Value'
              ELSE 'Low Value' END AS segment,
         order_count AS purchase_count,
         CASE WHEN order_count = 1 THEN 'One-time'
              WHEN order_count BETWEEN 2 AND 5 THEN 'Occasional'
              WHEN order_count BETWEEN 6 AND 20 THEN 'Regular' ELSE 'Frequent' END AS customer_type,
         CAST(date_diff('day', CAST(first_purchase AS DATE), CAST(last_purchase AS DATE)) AS INTEGER)
             AS customer_lifespan_days
  FROM cust
)"""

_CUSTOMERS_CTE = f"WITH {LINES_CTE_SQL},{_CUSTOMER_ROWS_SQL}"

CUSTOMER_STATS_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_id, total_spent, order_count, unique_products, avg_order_value,
       first_purchase, last_purchase FROM labelled"""

CUSTOMER_SEGMENTS_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_id, total_spent, order_count, unique_products, avg_order_value,
       first_purchase, last_purchase, segment FROM labelled"""

SEGMENT_SUMMARY_SQL = f"""{_CUSTOMERS_CTE}
SELECT segment, count(*) AS customer_count,
       CAST(sum(spent) AS DOUBLE) / count(*) AS avg_spent,
       CAST(sum(order_count) AS DOUBLE) / count(*) AS avg_orders,
       avg(avg_order_value) AS avg_order_value
FROM labelled GROUP BY segment"""

SEGMENT_SHARES_SQL = f"""{_CUSTOMERS_CTE}
SELECT segment, count(*) AS customer_count,
       100.0 * count(*) / sum(count(*)) OVER () AS customer_pct
FROM labelled GROUP BY segment"""

CUSTOMER_RETENTION_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_id, purchase_count, first_purchase, last_purchase,
       customer_lifespan_days, customer_type FROM labelled"""

RETENTION_SUMMARY_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_type, count(*) AS customer_count,
       CAST(sum(purchase_count) AS DOUBLE) / count(*) AS avg_purchases,
       CAST(sum(customer_lifespan_days) AS DOUBLE) / nullif(count(customer_lifespan_days), 0)
           AS avg_lifespan_days
FROM labelled GROUP BY customer_type"""

RETENTION_SHARES_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_type, count(*) AS customer_count,
       100.0 * count(*) / sum(count(*)) OVER () AS customer_pct
FROM labelled GROUP BY customer_type"""

CUSTOMER_PROFILE_SQL = f"""{_CUSTOMERS_CTE}
SELECT customer_id, total_spent, order_count, unique_products, segment, purchase_count,
       customer_type, first_purchase, last_purchase, customer_lifespan_days, country_count
FROM labelled"""

SEGMENT_RETENTION_MATRIX_SQL = f"""{_CUSTOMERS_CTE}
SELECT segment, customer_type, count(*) AS customer_count, CAST(sum(spent) AS DOUBLE) AS total_spent
FROM labelled GROUP BY segment, customer_type"""

HIGH_VALUE_SHARE_SQL = f"""{_CUSTOMERS_CTE}
SELECT coalesce(100.0 * count(*) FILTER (WHERE spent >= 1000) / nullif(count(*), 0), 0)
       AS high_value_pct
FROM labelled"""

SPEND_HISTOGRAM_SQL = f"""WITH {LINES_CTE_SQL},
spend AS (SELECT customer_id, CAST(sum({AMOUNT_SQL}) * 10000 AS BIGINT) AS u
          FROM light GROUP BY customer_id),
b0 AS (SELECT min(u) AS lo_u, max(u) AS hi_u FROM spend),
b AS (SELECT CASE WHEN lo_u = hi_u THEN lo_u - 5000 ELSE lo_u END AS lo,
             CASE WHEN lo_u = hi_u THEN hi_u + 5000 ELSE hi_u END AS hi
      FROM b0 WHERE lo_u IS NOT NULL),
counts AS (SELECT CAST(least((u - lo) * 50 // (hi - lo), 49) AS INTEGER) AS bin, count(*) AS customer_count
           FROM spend, b GROUP BY 1),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT grid.bin,
       CAST(lo AS DOUBLE) / 10000.0 + grid.bin * (CAST(hi - lo AS DOUBLE) / 10000.0 / 50.0) AS bin_start,
       CAST(lo AS DOUBLE) / 10000.0 + (grid.bin + 1) * (CAST(hi - lo AS DOUBLE) / 10000.0 / 50.0) AS bin_end,
       coalesce(customer_count, 0) AS customer_count
FROM grid CROSS JOIN b LEFT JOIN counts ON counts.bin = grid.bin"""

TOP_CUSTOMERS_SQL = f"""WITH {LINES_CTE_SQL},
g AS (SELECT customer_id, country, sum({AMOUNT_SQL}) AS spent,
             count(invoice_no) AS order_count, count(DISTINCT stock_code) AS unique_products,
             CAST(sum({AMOUNT_SQL}) AS DOUBLE) / count(*) AS avg_order_value
      FROM clean GROUP BY customer_id, country)
SELECT CAST(row_number() OVER (ORDER BY spent DESC, customer_id ASC NULLS LAST, country ASC NULLS LAST)
            AS INTEGER) AS rank,
       customer_id, country, CAST(spent AS DOUBLE) AS total_spent, order_count, unique_products,
       avg_order_value
FROM g ORDER BY rank LIMIT 20"""

TOP_SPENDERS_SQL = f"""{_CUSTOMERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY spent DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, total_spent, order_count, unique_products, avg_order_value
FROM labelled ORDER BY rank LIMIT 10"""

TOP_SPENDERS_WITH_INVOICES_SQL = f"""WITH {LINES_CTE_SQL},
g AS (SELECT customer_id, sum({AMOUNT_SQL}) AS spent, count(DISTINCT invoice_no) AS invoice_count,
             CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM light GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spent DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, CAST(spent AS DOUBLE) AS total_spent, invoice_count, total_quantity
FROM g ORDER BY rank LIMIT 10"""
