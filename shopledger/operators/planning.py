"""Customer and product figures for campaigns and stock: scores relative to all
customers, cohorts by first purchase, product classes and a demand forecast.

Each takes clean lines, or a small table made from them that a job stores
first because it is read several times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import amount_dec
from shopledger.operators.cleaning import AMOUNT_SQL, CLEAN_LINES_SQL
from shopledger.operators.cumulative import weight_above

SCORES = 5
A_LIMIT, B_LIMIT = 80, 95
#: Days of a planning period, and how many past periods a forecast looks at.
PERIOD_DAYS, PERIODS = 28, 12
#: Days within which a customer should buy again, and how many past such periods teach how likely that is.
RETURN_DAYS, RETURN_PERIODS = 90, 8
#: Customers of average behaviour added to each group, so that small groups don't claim certainty.
PRIOR_CUSTOMERS = 10


def customer_values(lines: DataFrame) -> DataFrame:
    """Per customer the latest purchase, the distinct invoices and the exact spend."""
    return lines.groupBy("customer_id").agg(
        F.max("invoice_ts").cast("date").alias("last_date"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum(amount_dec()).alias("spent"),
    )


def rfm_scores(values: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer of :func:`customer_values`,
    each scored from 1 to 5 by the share of customers who do strictly worse.
    Equal values score alike; a customer without a dated line has no recency."""
    latest = values.agg(F.max("last_date")).scalar()
    scored = values.select(
        "*",
        F.date_diff(latest, "last_date").alias("recency_days"),
        (-F.col("invoice_count")).alias("_few"),
        (-F.col("spent")).alias("_little"),
    )
    for worse_above, score in (("recency_days", "recency_score"), ("_few", "frequency_score"), ("_little", "spend_score")):
        worse = weight_above(scored.select(worse_above), worse_above, F.lit(1))
        points = F.expr(f"int(1 + {SCORES} * above div total)")
        scored = scored.join(worse.select(worse_above, points.alias(score)), worse_above, "left")
    return scored.select(
        "customer_id",
        "recency_days",
        "invoice_count",
        F.col("spent").cast("double").alias("total_spent"),
        "recency_score",
        "frequency_score",
        "spend_score",
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's size and how
    many of its customers bought.  Lines without a time are left out."""
    months = lines.filter(F.col("invoice_ts").isNotNull()).select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort", first)
        .groupBy(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))  # all of them bought in the first month
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (100 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Exact revenue and units per stock code; lines without a code are one product."""
    return lines.groupBy("stock_code").agg(F.sum(amount_dec()).alias("revenue"), F.sum("quantity").alias("total_quantity"))


def product_abc_classes(totals: DataFrame, a_limit: int = A_LIMIT, b_limit: int = B_LIMIT) -> DataFrame:
    """Products of :func:`product_totals` in class A, B or C by the percentage
    of revenue that products with more revenue earn."""
    above = weight_above(totals, "revenue", F.col("revenue"))
    below = lambda limit: 100 * F.col("above") < limit * F.col("total")
    return totals.join(above, "revenue").select(
        "stock_code",
        F.col("revenue").cast("double").alias("total_revenue"),
        "total_quantity",
        (100 * F.col("above").cast("double") / F.col("total").cast("double")).alias("revenue_above_pct"),
        F.when(below(a_limit), "A").when(below(b_limit), "B").otherwise("C").alias("abc_class"),
    )


def median_of(values: list[Column], known: Column) -> Column:
    """The median of the first ``known`` of ``values``."""
    ordered = F.sort_array(F.slice(F.array(*values), F.lit(1), known))
    low, high = F.floor((known + 1) / 2).cast("int"), F.floor((known + 2) / 2).cast("int")
    return (F.element_at(ordered, low) + F.element_at(ordered, high)) / 2


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Units per product in the next 28 days, and the same forecast made 28 days
    ago beside what was then sold.

    The forecast is the product's share of all units sold, the median of up to
    twelve past periods of 28 days since its first sale, times the mean units of
    the last two periods.  So it follows the season, and one bulk order of a
    product doesn't move its share.
    """
    dated = lines.filter(F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
    latest = dated.agg(F.max("invoice_ts").cast("date")).scalar()
    period = F.floor(F.date_diff(latest, F.col("invoice_ts").cast("date")) / PERIOD_DAYS).cast("int")
    units = [F.col(f"units_{i}") for i in range(PERIODS + 1)]
    sold = (
        dated.select("stock_code", "quantity", period.alias("period"))
        .groupBy("stock_code")
        .agg(
            F.max("period").alias("oldest"),
            *(F.coalesce(F.sum(F.when(F.col("period") == i, F.col("quantity"))), F.lit(0)).alias(f"units_{i}") for i in range(PERIODS + 1)),
        )
    )
    totals = sold.agg(F.array(*map(F.sum, units))).scalar()
    shares = [F.coalesce(F.try_divide(u, totals[i]), F.lit(0.0)) for i, u in enumerate(units)]

    def forecast(since: int, known: Column) -> Column:
        level = F.coalesce((totals[since] + totals[since + 1]) / 2, F.lit(0.0))
        return level * median_of(shares[since : since + PERIODS], F.least(known, F.lit(PERIODS)))

    return sold.filter(F.col("oldest") > 0).select(
        "stock_code",
        units[0].alias("actual_units"),
        units[1].alias("baseline_units"),
        forecast(1, F.col("oldest")).alias("backtest_units"),
        forecast(0, F.col("oldest") + 1).alias("forecast_units"),
    )


def customer_dates(lines: DataFrame) -> DataFrame:
    """The distinct dates on which each customer bought."""
    return lines.filter(F.col("invoice_ts").isNotNull()).select("customer_id", "invoice_date").distinct()


def repurchase_forecast(dates: DataFrame, days: int = RETURN_DAYS, periods: int = RETURN_PERIODS) -> DataFrame:
    """The chance that a customer buys again within ``days`` dates, from :func:`customer_dates`,
    and the same forecast made ``days`` dates ago beside what then happened.

    Time is cut into periods counted back from the latest date.  At the start of each,
    customers are grouped by how long ago they last bought and on how many dates so far;
    the share of a group that bought in the periods known by then is its forecast.
    """
    latest = dates.agg(F.max("invoice_date")).scalar()
    age = F.date_diff(latest, "invoice_date")
    # a date is history for the periods after its own, numbered by the periods that follow them, and the outcome of its own
    histories = dates.select("customer_id", age.alias("age"), F.floor(age / days).cast("int").alias("own")).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.least(F.col("own") + 1, F.lit(periods))))
    )
    known = F.col("own") >= F.col("start")
    states = (
        histories.groupBy("customer_id", "start")
        .agg(
            F.min(F.when(known, F.col("age") - days * F.col("start"))).alias("since"),
            F.count_if(known).alias("bought"),
            F.max(~known).alias("again"),
        )
        .filter("bought > 0")
        .select("customer_id", "start", "again", F.floor(F.log2(1 + F.col("since") / 7)).alias("since"), F.floor(2 * F.log2("bought")).alias("bought"))
    )
    groups = states.filter("start > 0").groupBy("start", "since", "bought").agg(F.count(F.lit(1)).alias("n"), F.count_if("again").alias("returned"))
    learned = groups.select(F.explode(F.sequence(F.lit(0), F.least(F.col("start") - 1, F.lit(1)))).alias("start"), "since", "bought", "n", "returned")
    mean = F.sum(F.sum("returned")).over(Window.partitionBy("start")) / F.sum(F.sum("n")).over(Window.partitionBy("start"))
    chances = learned.groupBy("start", "since", "bought").agg(
        ((F.sum("returned") + PRIOR_CUSTOMERS * mean) / (F.sum("n") + PRIOR_CUSTOMERS)).alias("chance"), mean.alias("mean")
    )
    means = chances.groupBy("start").agg(F.max("mean").alias("mean"))
    forecast = (
        states.filter("start <= 1")
        .join(chances.drop("mean"), ["start", "since", "bought"], "left")
        .join(means, "start", "left")
        .withColumn("chance", F.coalesce("chance", "mean", F.lit(0.5)))
    )
    at = lambda start, column: F.max(F.when(F.col("start") == start, F.col(column)))
    return (
        forecast.groupBy("customer_id")
        .agg(at(1, "again").alias("bought_again"), at(1, "chance").alias("backtest_probability"), at(0, "chance").alias("next_probability"))
        .filter(F.col("bought_again").isNotNull())
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``invoice_lines``.

RFM_SCORES_SQL = f"""WITH l AS ({CLEAN_LINES_SQL}),
c AS (SELECT customer_id, max(CAST(invoice_ts AS DATE)) AS d, count(DISTINCT invoice_no) AS invoice_count,
             sum({AMOUNT_SQL}) AS spent FROM l GROUP BY 1),
r AS (SELECT *, CAST((SELECT max(d) FROM c) - d AS INTEGER) AS recency_days FROM c)
SELECT customer_id, recency_days, invoice_count, CAST(spent AS DOUBLE) AS total_spent,
       CASE WHEN d IS NOT NULL THEN CAST(1 + ((5 * (SELECT count(*) FROM r o WHERE o.recency_days > r.recency_days))
            // (SELECT count(d) FROM r)) AS INTEGER) END AS recency_score,
       CAST(1 + ((5 * (rank() OVER (ORDER BY invoice_count) - 1)) // count(*) OVER ()) AS INTEGER) AS frequency_score,
       CAST(1 + ((5 * (rank() OVER (ORDER BY spent) - 1)) // count(*) OVER ()) AS INTEGER) AS spend_score
FROM r"""

COHORT_RETENTION_SQL = f"""WITH l AS ({CLEAN_LINES_SQL}),
f AS (SELECT customer_id, min(date_trunc('month', invoice_ts)) AS cohort FROM l WHERE invoice_ts IS NOT NULL GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, date_trunc('month', invoice_ts)) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       100.0 * count(DISTINCT customer_id) / cohort_size AS retention_pct
FROM l JOIN f USING (customer_id) JOIN s USING (cohort) WHERE invoice_ts IS NOT NULL GROUP BY 1, 2, 3"""

PRODUCT_ABC_CLASSES_SQL = f"""WITH l AS ({CLEAN_LINES_SQL}),
p AS (SELECT stock_code, sum({AMOUNT_SQL}) AS revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM l GROUP BY 1),
a AS (SELECT *, (SELECT coalesce(sum(revenue), 0) FROM p o WHERE o.revenue > p.revenue) AS above,
             (SELECT sum(revenue) FROM p) AS total FROM p)
SELECT stock_code, CAST(revenue AS DOUBLE) AS total_revenue, total_quantity,
       100 * CAST(above AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_above_pct,
       CASE WHEN 100 * above < 80 * total THEN 'A' WHEN 100 * above < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM a"""
