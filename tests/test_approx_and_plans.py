"""Approximate figures against exact counts, and the shape of key plans."""

import math
import re

from pyspark.sql import functions as F

from shopledger.operators import approx, baskets, customers, pivots, products, returns, temporal
from shopledger.plans import jobs, runs
from shopledger.sources import storage


def test_approx_kpis_within_tolerance(spark, data_root):
    lines = jobs.clean(spark, f"{data_root}/sf0.01")
    a = approx.approx_kpis(lines).first()
    exact = lines.agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("stock_code").alias("p"), F.count(F.lit(1)).alias("n")).first()
    assert a.total_orders == exact.n
    assert abs(a.approx_unique_customers - exact.c) <= 0.10 * exact.c
    assert abs(a.approx_unique_products - exact.p) <= 0.10 * exact.p


def test_approx_groups_within_tolerance(spark, data_root):
    lines = jobs.clean(spark, f"{data_root}/sf0.01")
    months = approx.approx_monthly_customers(lines).join(temporal.monthly_sales(lines), ["year", "month"])
    for r in months.collect():
        assert abs(r.approx_unique_customers - r.unique_customers) <= 0.15 * r.unique_customers
    reach = approx.approx_product_reach(lines)
    exact = lines.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("c"))
    joined = reach.join(exact, reach.stock_code.eqNullSafe(exact.stock_code)).collect()
    assert len(joined) == reach.count() == exact.count()
    for r in joined:
        assert abs(r.approx_customers - r.c) <= 0.15 * r.c


def test_spend_quantiles_are_ranked_customer_spends(spark, data_root):
    lines = jobs.clean(spark, f"{data_root}/sf0.01")
    spends = sorted(r.total_spent for r in customers.customer_stats(lines).collect())
    n = len(spends)
    got = approx.spend_quantiles(lines).orderBy("quantile").collect()
    assert [r.quantile for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert [r.spend for r in got] == sorted(r.spend for r in got)
    for r in got:
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, s in enumerate(spends) if abs(s - r.spend) < 1e-6]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_take_ordered(spark, data_root):
    df = products.top_products_by_revenue(jobs.clean(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in _plan(df)


def test_cleaning_pushes_filters_to_scan(spark, data_root):
    df = temporal.hourly_sales(jobs.clean(spark, f"{data_root}/sf0.001"))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(customer_id)" in pushed and "IsNotNull(unit_price)" in pushed
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "country" not in read_schema and "stock_code" not in read_schema
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_profiles_scan_once(spark, data_root):
    for job in (jobs.kpis_job, jobs.cleaning_funnel_job, jobs.dataset_summary_job, jobs.basket_summary_job):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert plan.count("FileScan") == 1, job.__name__


def _before_first_shuffle(df):
    return _plan(df).rsplit("Exchange", 1)[1]


def test_customer_summaries_are_not_summed_up_before_lines_are_dealt_out(spark, data_root):
    lines = jobs.clean(spark, f"{data_root}/sf0.001")
    for name in ("customers", "customer_countries"):
        assert "Aggregate" not in _before_first_shuffle(runs.summaries(lines)[name]), name


def test_clean_table_moves_only_what_cannot_be_derived(spark, data_root, scratch):
    lines = jobs.clean(spark, f"{data_root}/sf0.001")
    derived = ("line_amount", "day_of_week", "hour", "invoice_date", "day_name")
    stored = storage.read_processed_version(spark, storage.write_processed(lines.drop(*derived), scratch))
    assert stored.count() == lines.count() and stored.exceptAll(lines).isEmpty()


def test_staged_results_take_customers_from_stored_months(spark, data_root, scratch, monkeypatch):
    read, store = {}, runs.stored

    def noting(tables, path, reuse=False):
        read.update({name: df.inputFiles() for name, df in tables.items()})
        return store(tables, path, reuse)

    monkeypatch.setattr(runs, "stored", noting)
    runs.staged_results(jobs.clean(spark, f"{data_root}/sf0.001"), scratch)
    for name in ("customers", "customer_countries"):
        assert read[name] and all("customer_months" in f for f in read[name]), name


def test_repeated_lines_are_not_grouped_before_lines_are_dealt_out(spark, data_root):
    groups = returns.repeated_lines(jobs.raw_lines(spark, f"{data_root}/sf0.001"))
    assert "Aggregate" not in _before_first_shuffle(groups)


def test_recommendations_size_tasks_by_lines(spark, data_root, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 100)
    lines = jobs.clean(spark, f"{data_root}/sf0.001")
    rules = baskets.product_associations(baskets.baskets(lines))
    tasks = lines.dropna(subset=["stock_code"]).count() // 100 + 1
    plan = _plan(baskets.product_recommendations(lines, rules))
    assert re.search(rf"hashpartitioning\(customer_id#\d+L, {tasks}\)", plan)


def test_cube_does_not_repeat_customers_for_every_subset(spark, data_root):
    plan = _plan(pivots.sales_cube(jobs.clean(spark, f"{data_root}/sf0.001")))
    assert "Expand" not in plan


def test_both_products_of_a_pair_share_one_shuffle(spark, data_root, scratch):
    version = storage.write_table(baskets.baskets(jobs.clean(spark, f"{data_root}/sf0.001")), scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rules = baskets.product_associations(spark.read.parquet(version))
        assert rules.collect()
        assert re.search(r"ReusedExchange .*hashpartitioning\(invoice_no", _plan(rules))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_associations_skip_missing_invoices_and_count_repeated_lines_once(spark):
    rows = [("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), (None, "A"), (None, "B"), ("4", None)]
    held = baskets.baskets(spark.createDataFrame(rows, "invoice_no string, stock_code string"))
    found = {(r.stock_code, r.other_code): (r.invoice_count, r.support, r.confidence, r.lift) for r in baskets.product_associations(held).collect()}
    third = 2 / 3
    assert found == {("A", "B"): (2, third, third, 1.0), ("B", "A"): (2, third, 1.0, 1.0)}
    assert baskets.product_associations(held.limit(0)).count() == 0


def test_recommendations_move_only_products_that_rules_name(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 4)
    lines = [(1, "A1"), (1, "A1"), (1, "X9"), (2, "A1"), (2, "B2"), (3, "X9"), (4, None), (None, "A1"), (5, "FEE"), (5, "C3")]
    rules = [("A1", "B2", 0.5), ("A1", "C3", 0.5), ("A1", "FEE", 0.9), ("C3", "B2", 0.25), ("FEE", "B2", 0.75), (None, "B2", 1.0)]
    found = baskets.product_recommendations(
        spark.createDataFrame(lines, "customer_id long, stock_code string"),
        spark.createDataFrame(rules, "stock_code string, other_code string, confidence double"),
    )
    assert re.search(r"hashpartitioning\(customer_id#\d+L, stock_code#\d+, 3\).*LeftSemi", _plan(found), re.DOTALL)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "B2", 0.5), (1, 2, "C3", 0.5), (2, 1, "C3", 0.5), (5, 1, "B2", 0.75)]
