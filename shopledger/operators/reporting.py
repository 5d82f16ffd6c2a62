"""The plain-text business report and the numbers behind its charts.

Both work on the already aggregated results of :func:`shopledger.plans.runs.run_all`
(a handful of rows each), so their windows, unions and formatting cost
nothing next to the analyses themselves.  Amounts are rounded to whole cents
before formatting, so text and numbers agree.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.ranking import top_n


def _money(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%,.2f", F.round(c.cast("decimal(38,4)"), 2).cast("double"))


def _count(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%,d", c.cast("bigint"))


def _cut(col: str | Column, width: int, ellipsis: str = "") -> Column:
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("(no name)"))
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(ellipsis))).otherwise(c)


def _section(section_no: int, title: str, body: DataFrame, order: list[Column]) -> DataFrame:
    """Title line (line_no 1) then the body's ``text`` lines in ``order``."""
    numbered = body.select(
        F.lit(section_no).alias("section_no"),
        (F.row_number().over(Window.orderBy(*order)) + F.lit(1)).cast("int").alias("line_no"),
        F.col("text"),
    )
    spark = body.sparkSession
    head = spark.range(1).select(
        F.lit(section_no).alias("section_no"), F.lit(1).alias("line_no"), F.lit(title).alias("text")
    )
    return head.unionByName(numbered)


def report_lines(results: dict[str, DataFrame], top: int = 10, name_width: int = 40) -> DataFrame:
    """Business report as numbered lines: KPIs, top products by revenue,
    customer segments, top countries and peak hours.  A section whose
    result is absent is skipped."""
    sections = []
    if "kpis" in results:
        k = results["kpis"]
        items = [
            ("Total revenue", _money("total_revenue")),
            ("Total orders (lines)", _count("total_orders")),
            ("Unique customers", _count("unique_customers")),
            ("Unique products", _count("unique_products")),
            ("Average order value", _money("average_order_value")),
            ("Orders per customer", F.format_string("%.2f", F.round(F.col("orders_per_customer").cast("decimal(38,4)"), 2).cast("double"))),
            ("Revenue per customer", _money("revenue_per_customer")),
        ]
        body = k.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("i"), F.concat(F.lit(f"{label}: "), v).alias("text"))
                        for i, (label, v) in enumerate(items)
                    ]
                )
            )
        )
        sections.append(_section(1, "KEY PERFORMANCE INDICATORS", body, [F.col("i")]))
    if "top_products_by_revenue" in results:
        p = results["top_products_by_revenue"].filter(F.col("rank") <= top)
        body = p.select(
            "rank",
            F.format_string("%2d. %s - %s", F.col("rank"), _cut("description", name_width), _money("total_revenue")).alias(
                "text"
            ),
        )
        sections.append(_section(2, f"TOP {top} PRODUCTS BY REVENUE", body, [F.col("rank")]))
    if "segment_summary" in results:
        s = results["segment_summary"]
        body = s.select(
            "segment",
            F.format_string(
                "%s: %s customers, average spend %s", F.col("segment"), _count("customer_count"), _money("avg_spent")
            ).alias("text"),
        )
        sections.append(_section(3, "CUSTOMER SEGMENTS", body, [F.col("segment")]))
    countries = results.get("top_countries")
    if countries is None and "country_analysis" in results:
        countries = top_n(
            results["country_analysis"], top, [F.col("total_revenue").desc(), F.col("country").asc_nulls_last()]
        )
    if countries is not None:
        c = countries.filter(F.col("rank") <= top)
        body = c.select(
            "rank",
            F.format_string(
                "%2d. %s - %s (%s customers)",
                F.col("rank"),
                F.coalesce(F.col("country"), F.lit("(unknown)")),
                _money("total_revenue"),
                _count("unique_customers"),
            ).alias("text"),
        )
        sections.append(_section(4, f"TOP {top} COUNTRIES BY REVENUE", body, [F.col("rank")]))
    if "peak_hours" in results:
        h = results["peak_hours"]
        body = h.select(
            "rank",
            F.format_string(
                "%s: %s lines, revenue %s",
                F.coalesce(F.format_string("%02d:00", F.col("hour")), F.lit("unknown hour")),
                _count("order_count"),
                _money("total_revenue"),
            ).alias("text"),
        )
        sections.append(_section(5, "PEAK HOURS", body, [F.col("rank")]))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def _long(chart: str, df: DataFrame, label: Column, measures: list[str], order: list[Column]) -> DataFrame:
    wide = df.select(
        F.lit(chart).alias("chart"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        label.cast("string").alias("label"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    return wide.unpivot(["chart", "position", "label"], measures, "measure", "value")


def chart_series(results: dict[str, DataFrame], n: int = 15, label_width: int = 30) -> DataFrame:
    """Numbers behind the report charts in long form (chart, position,
    label, measure, value): KPIs, top products, segments, hourly and weekday
    sales, monthly revenue, top countries by revenue and their customers,
    and purchase-frequency classes."""
    parts = []
    k = results["kpis"]
    kpi_names = [
        "total_revenue",
        "total_orders",
        "unique_customers",
        "unique_products",
        "average_order_value",
        "revenue_per_customer",
    ]
    parts.append(
        k.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit("kpis").alias("chart"),
                            F.lit(i + 1).alias("position"),
                            F.lit(name).alias("label"),
                            F.lit("value").alias("measure"),
                            F.col(name).cast("double").alias("value"),
                        )
                        for i, name in enumerate(kpi_names)
                    ]
                )
            )
        )
    )
    prod = results["top_products_by_revenue"].filter(F.col("rank") <= n)
    parts.append(
        _long("top_products_revenue", prod, _cut("description", label_width, "..."), ["total_revenue"], [F.col("rank")])
    )
    parts.append(
        _long(
            "customer_segments",
            results["segment_summary"],
            F.col("segment"),
            ["customer_count", "avg_spent"],
            [F.col("segment")],
        )
    )
    parts.append(
        _long(
            "hourly_sales",
            results["hourly_sales"],
            F.col("hour"),
            ["total_revenue", "order_count"],
            [F.col("hour").asc_nulls_last()],
        )
    )
    parts.append(
        _long(
            "daily_sales",
            results["daily_sales"],
            F.col("day_name"),
            ["total_revenue"],
            [F.col("day_of_week").asc_nulls_last()],
        )
    )
    monthly = results["monthly_sales"]
    parts.append(
        _long(
            "monthly_revenue",
            monthly,
            F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", F.col("year"), F.col("month"))),
            ["total_revenue"],
            [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()],
        )
    )
    countries = results["country_analysis"]
    top = countries.orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_last()).limit(n)
    order = [F.col("total_revenue").desc(), F.col("country").asc_nulls_last()]
    parts.append(_long("top_countries_revenue", top, F.col("country"), ["total_revenue"], order))
    parts.append(_long("top_countries_by_revenue_customers", top, F.col("country"), ["unique_customers"], order))
    parts.append(
        _long(
            "customer_retention",
            results["retention_summary"],
            F.col("customer_type"),
            ["customer_count", "avg_purchases", "avg_lifespan_days"],
            [F.col("customer_type")],
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
