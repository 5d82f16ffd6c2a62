import os

from pyspark.sql import functions as F

from shopledger.operators import cleaning, reporting
from shopledger.plans import runs
from shopledger.streaming import jobs as streaming
from shopledger.sources import workbooks


def test_report_sections_and_numbers(edge_raw):
    results = runs.run_all(cleaning.clean_lines(edge_raw))
    lines = reporting.report_lines(results).orderBy("section_no", "line_no").collect()
    sections = sorted({r.section_no for r in lines})
    assert sections == [1, 2, 3, 4, 5]
    text = [r.text for r in lines]
    assert "Total revenue: 1,206.99" in text
    assert "Total orders (lines): 9" in text
    assert any(t.startswith(" 1. Red T-light - 1,000.00") for t in text)
    assert any(t.startswith(" 1. Norway - 699.99 (3 customers)") for t in text)
    assert any(t.startswith("10:00: 3 lines") for t in text)
    # line numbers are dense within each section, title first
    for s in sections:
        nums = [r.line_no for r in lines if r.section_no == s]
        assert nums == list(range(1, len(nums) + 1))


def test_report_skips_absent_sections(edge_raw):
    results = runs.run_all(cleaning.clean_lines(edge_raw))
    only = {"kpis": results["kpis"]}
    assert {r.section_no for r in reporting.report_lines(only).collect()} == {1}


def test_chart_series_long_form(edge_raw):
    results = runs.run_all(cleaning.clean_lines(edge_raw))
    series = reporting.chart_series(results, n=15, label_width=5)
    assert series.columns == ["chart", "position", "label", "measure", "value"]
    charts = {r.chart for r in series.select("chart").distinct().collect()}
    assert len(charts) == 9
    kpi = {r.label: r.value for r in series.filter(F.col("chart") == "kpis").collect()}
    assert abs(kpi["total_revenue"] - 1206.994) < 1e-9
    labels = [r.label for r in series.filter(F.col("chart") == "top_products_revenue").orderBy("position").collect()]
    assert labels[0] == "Red T..."
    hourly = series.filter((F.col("chart") == "hourly_sales") & (F.col("measure") == "order_count"))
    assert sum(r.value for r in hourly.collect()) == 9


def test_stream_ingest_workbooks_resumes(spark, scratch):
    from tests.test_workbooks import ROWS, build_workbook

    landing = os.path.join(scratch, "listing")
    os.makedirs(landing)
    out = os.path.join(scratch, "wb")
    good = build_workbook(ROWS[:3])
    bad = good[:100]
    batches = [[("a.xlsx", good, len(good))], [("b.xlsx", good, len(good)), ("c.xlsx", bad, len(bad))]]
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"

    def land(i, files):
        df = spark.createDataFrame([(p, None, n, c) for p, c, n in files], schema)
        df.coalesce(1).write.parquet(os.path.join(scratch, f"src{i}"))
        src = os.path.join(scratch, f"src{i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, part), os.path.join(landing, f"listing-{i}.parquet"))

    def run():
        stream = streaming.read_workbook_listing_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        streaming.stream_ingest_workbooks(stream, f"{out}/lines", f"{out}/errors", f"{out}/ck")

    land(0, batches[0])
    run()
    land(1, batches[1])
    run()
    run()
    lines = streaming.read_ingested_workbook_lines(spark, f"{out}/lines")
    per_file = {r.source_path: r["count"] for r in lines.groupBy("source_path").count().collect()}
    assert per_file == {"a.xlsx": 3, "b.xlsx": 3}
    errors = streaming.read_ingest_errors(spark, f"{out}/errors").collect()
    assert [e.path for e in errors] == ["c.xlsx"]
    batch = spark.createDataFrame([(p, c, n) for p, c, n in batches[0] + batches[1]], "path string, content binary, length bigint")
    expected = workbooks.workbook_lines(workbooks.decode_workbook_files(batch))
    assert sorted(map(tuple, lines.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_run_result_names(edge_raw):
    assert tuple(runs.run_all(cleaning.clean_lines(edge_raw))) == runs.MAIN_RESULTS
    assert tuple(runs.run_light(edge_raw)) == runs.LIGHT_RESULTS


def test_landing_workbook_stream(spark, scratch):
    from tests.test_workbooks import ROWS, build_workbook

    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "u000"))
    content = build_workbook(ROWS[:3])
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(landing, "u000", name), "wb") as fh:
            fh.write(content)
    out = os.path.join(scratch, "wb")
    stream = streaming.read_landing_workbooks_stream(spark, landing, max_files_per_trigger=1)
    streaming.stream_ingest_workbooks(stream, f"{out}/lines", f"{out}/errors", f"{out}/ck")
    lines = streaming.read_ingested_workbook_lines(spark, f"{out}/lines")
    assert lines.count() == 6


def test_full_and_light_runs_store_their_outputs(spark, edge_raw, scratch):
    from shopledger.sources import storage

    work = os.path.join(scratch, "run")
    counts = {r.result_name: r.row_count for r in runs.full_analysis_run(edge_raw, work).collect()}
    assert set(counts) == set(runs.MAIN_RESULTS) and counts["kpis"] == 1 and counts["customer_segments"] == 5
    assert storage.is_complete(spark, f"{work}/clean_lines")
    assert storage.is_complete(spark, f"{work}/export")
    report = spark.read.text(storage.latest_version(spark, os.path.join(work, "reports", "report_text"))).collect()
    text = [r.value for r in report]
    assert text[0] == "KEY PERFORMANCE INDICATORS" and "PEAK HOURS" in text and "TOP 10 COUNTRIES BY REVENUE" in text
    summary = storage.read_latest(spark, f"{work}/reports/dataset_summary").first()
    assert summary.total_records == 9

    light = {r.result_name: r.row_count for r in runs.simple_analysis_run(edge_raw, os.path.join(scratch, "light")).collect()}
    assert tuple(light) == runs.LIGHT_RESULTS and light["spend_histogram"] == 50 and light["raw_overview"] == 1
    removed = storage.read_latest(spark, os.path.join(scratch, "light", "reports", "light_profile")).first()
    assert (removed.initial_rows, removed.light_rows, removed.light_removed) == (17, 11, 6)


def test_settings_change_thresholds_and_lengths(edge_raw):
    from shopledger.config import AnalysisSettings

    settings = AnalysisSettings(high_value=500, medium_value=50, top_products=3, peak_hours=2, min_unit_price=1)
    results = runs.run_all(cleaning.clean_lines(edge_raw, settings.min_quantity, settings.min_unit_price), settings=settings)
    segments = {r.customer_id: (r.segment, r.total_spent) for r in results["customer_segments"].collect()}
    assert segments[1][0] == "High Value" and segments[3][0] == "Medium Value"
    # the 0.001 vouchers fall under the minimum price; the 5.00 fee line stays
    assert segments[4] == ("Low Value", 5.0)
    assert results["top_products_by_revenue"].count() == 3 and results["peak_hours"].count() == 2
    light = runs.run_light(edge_raw, AnalysisSettings(top_light=2, histogram_bins=5))
    assert light["top_descriptions"].count() == 2 and light["spend_histogram"].count() == 5


def test_main_results_read_only_the_summary_tables(spark, data_root, scratch):
    from shopledger.operators import insights
    from shopledger.plans import jobs

    lines = jobs.clean(spark, f"{data_root}/sf0.001")
    tables = runs.stored(runs.summaries(lines), scratch)
    results = runs.results_from(tables) | {"leaders": insights.leaders(tables)}
    results |= {"report": reporting.report_lines(results), "charts": reporting.chart_series(results)}
    for name, df in results.items():
        files = df.inputFiles()
        assert files and all(scratch in f for f in files), name
    assert all(len(df.inputFiles()) == 1 for df in runs.summaries(lines).values())
    # a stored copy is taken again only where that is asked for
    again = runs.stored(runs.summaries(lines), scratch, reuse=True)
    assert {n: sorted(d.inputFiles()) for n, d in again.items()} == {n: sorted(d.inputFiles()) for n, d in tables.items()}
