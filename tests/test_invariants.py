"""Laws that tie the analyses together, on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopledger.operators import cleaning, customers, products, temporal
from shopledger.plans import jobs
from shopledger.schema import LOADED_SCHEMA
from shopledger.sources.conform import conform_invoice_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return jobs.clean(spark, f"{data_root}/sf0.01")


def _total(df, col="total_revenue"):
    return df.agg(F.sum(col)).first()[0]


def test_funnel_never_rises(spark, data_root):
    f = jobs.cleaning_funnel_job(spark, f"{data_root}/sf0.01").first()
    assert f.initial_rows >= f.after_customer >= f.after_description >= f.after_positive
    assert f.light_rows >= f.after_positive
    assert f.after_positive == jobs.clean(spark, f"{data_root}/sf0.01").count()


def test_results_do_not_depend_on_partitioning(lines):
    shuffled = lines.repartition(7)
    for fn in (products.top_products_by_revenue, customers.top_customers, temporal.peak_hours):
        assert fn(lines).collect() == fn(shuffled).collect()
    a = sorted(customers.customer_segments(lines).collect())
    b = sorted(customers.customer_segments(shuffled).collect())
    assert a == b


def test_dominant_customer_is_pre_aggregated(spark):
    # made-up lines in which one customer holds a third of all lines
    t = dt.datetime(2025, 5, 1, 9, 0)
    rows = [(f"{i}", f"P{i % 50}", "ITEM", 1, t, 2.0, 10001.0 if i % 3 == 0 else float(100000 + i), "Ireland") for i in range(3000)]
    lines = cleaning.clean_lines(conform_invoice_lines(spark.createDataFrame(rows, LOADED_SCHEMA)))
    stats = customers.customer_stats(lines)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert "partial_sum" in plan[first_exchange:]
    big = stats.filter(F.col("customer_id") == 10001).first()
    assert (big.order_count, big.unique_products, big.total_spent) == (1000, 50, 2000.0)


def test_results_do_not_depend_on_session_time_zone(spark, edge_raw):
    lines = cleaning.clean_lines(edge_raw)

    def snapshot():
        return (
            sorted(map(tuple, temporal.hourly_sales(lines).collect()), key=repr),
            sorted(map(tuple, temporal.calendar_daily_sales(lines).collect()), key=repr),
            sorted(map(tuple, customers.customer_retention(lines).collect()), key=repr),
        )

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "job,measure,n",
    [
        ("top_products_by_revenue", "total_revenue", 20),
        ("top_products_by_quantity", "total_quantity", 20),
        ("top_products_by_quantity_light", "total_quantity", 10),
        ("top_descriptions", "total_quantity", 10),
        ("top_customers", "total_spent", 20),
        ("top_spenders", "total_spent", 10),
        ("top_spenders_with_invoices", "total_spent", 10),
        ("top_countries", "total_revenue", 10),
        ("top_countries_light", "total_revenue", 10),
        ("peak_hours", "order_count", 5),
    ],
)
def test_rankings_are_ordered(spark, data_root, job, measure, n):
    rows = sorted(getattr(jobs, f"{job}_job")(spark, f"{data_root}/sf0.01").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, n + 1))
    values = [r[measure] for r in rows]
    assert values == sorted(values, reverse=True)


def test_preview_is_in_key_order(spark, data_root):
    rows = sorted(jobs.preview_lines_job(spark, f"{data_root}/sf0.01").collect(), key=lambda r: r.position)
    keys = [(r.invoice_no, r.description, r.quantity, r.unit_price) for r in rows]
    assert [r.position for r in rows] == list(range(1, 11))
    assert keys == sorted(keys, key=lambda k: tuple((x is not None, x) for x in k))
