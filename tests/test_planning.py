from pyspark.sql import functions as F

from shopledger.operators import planning
from shopledger.operators.cumulative import weight_above
from shopledger.plans import jobs


def test_weight_above_equals_brute_force(spark):
    values = [None, -5, -5, 0, 1, 1, 2, 1000, 10**9]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    known = values[1:]
    got = {r.v: (r.above, r.total) for r in weight_above(rows, "v", F.lit(1)).collect()}
    assert got == {v: (sum(x > v for x in known), len(known)) for v in known}


def test_forecast_beats_the_last_period_and_ignores_the_held_out_one(spark, data_root):
    lines = jobs.clean(spark, f"{data_root}/sf0.01").select("stock_code", "invoice_ts", "quantity")
    found = {r.stock_code: r for r in planning.demand_forecast(lines).collect()}
    error = lambda field: sum(abs(r[field] - r.actual_units) for r in found.values())
    assert len(found) >= 300 and error("backtest_units") < error("baseline_units")
    assert all(r.forecast_units >= 0 for r in found.values())
    latest = lines.agg(F.max("invoice_ts").cast("date")).first()[0]
    held_out = F.date_diff(F.lit(latest), F.col("invoice_ts").cast("date")) < 28
    changed = lines.withColumn("quantity", F.when(held_out, F.col("quantity") + 7).otherwise(F.col("quantity")))
    assert {r.stock_code: r.backtest_units for r in planning.demand_forecast(changed).collect()} == {
        k: r.backtest_units for k, r in found.items()
    }


def test_all_sources_load_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    count = lambda df: {r.source: r["count"] for r in df.groupBy("source").count().collect()}
    first = count(jobs.load_all_sources_job(spark, folder))
    assert set(first) == {"invoice_lines", "export_rows", "workbook_files"}
    assert first["invoice_lines"] == jobs.clean(spark, folder).count()
    assert count(jobs.load_all_sources_job(spark, folder)) == first


def test_repurchase_forecast_beats_the_average_and_ignores_the_held_out_period(spark, data_root):
    dates = planning.customer_dates(jobs.clean(spark, f"{data_root}/sf0.1")).persist()
    found = {r.customer_id: r for r in planning.repurchase_forecast(dates).collect()}
    latest = dates.agg(F.max("invoice_date")).first()[0]
    held_out = F.date_diff(F.lit(latest), "invoice_date") < 90
    before = {r.customer_id for r in dates.filter(~held_out).collect()}
    again = {r.customer_id for r in dates.filter(held_out).collect()}
    assert set(found) == before and all(r.bought_again == (c in again) for c, r in found.items())
    assert all(0 <= p <= 1 for r in found.values() for p in (r.backtest_probability, r.next_probability))
    error = lambda guess: sum((guess(r) - r.bought_again) ** 2 for r in found.values()) / len(found)
    share = len(before & again) / len(before)
    assert error(lambda r: r.backtest_probability) < 0.95 * error(lambda r: share)
    kept = dates.filter(~held_out | (F.col("invoice_date") == F.lit(latest)))
    assert {r.customer_id: r.backtest_probability for r in planning.repurchase_forecast(kept).collect()} == {
        c: r.backtest_probability for c, r in found.items()
    }
    assert planning.repurchase_forecast(dates.limit(0)).count() == 0
