"""Streams that lose nothing, damaged uploads, and values at the edge of their types."""

import datetime as dt
import os
import shutil
import time
from shopledger.operators import customers
from shopledger.plans import jobs
from shopledger.schema import LOADED_SCHEMA
from shopledger.sources import storage
from shopledger.sources.workbooks import decode_workbook_files, validate_workbook_files
from shopledger.streaming import customers as customer_streams
from shopledger.streaming import jobs as streaming
from tests.test_workbooks import build_workbook


def _land(lines, folder, name, days_old=0):
    """Write ``lines`` as one Parquet file with an old modification time."""
    lines.coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")
    then = time.time() - 86400 * days_old
    os.utime(f"{folder}/{name}.parquet", (then, then))


def _lines(spark, invoice, n):
    at = dt.datetime(2025, 3, 1, 10)
    return spark.createDataFrame([(invoice, f"A{i}", "MUG", 2, at, 1.5, 7.0, "Norway") for i in range(n)], LOADED_SCHEMA)


def test_stream_job_goes_on_and_takes_old_files(spark, scratch):
    folder = os.path.join(scratch, "invoice_lines.parquet")
    _land(_lines(spark, "1", 3), folder, "a")
    assert jobs.stream_clean_lines_job(spark, scratch).count() == 3
    assert jobs.stream_kpis_job(spark, scratch).first().total_orders == 3
    _land(_lines(spark, "2", 4), folder, "b", days_old=10)
    assert jobs.stream_clean_lines_job(spark, scratch).count() == 7
    assert jobs.stream_kpis_job(spark, scratch).first().total_orders == 7


def test_replayed_batch_counts_once(spark, scratch):
    folder = os.path.join(scratch, "lines")
    _land(_lines(spark, "1", 3), folder, "a")
    table, checkpoint = os.path.join(scratch, "hourly"), os.path.join(scratch, "checkpoint")
    streaming.stream_hourly_revenue(streaming.read_line_stream(spark, folder), table, checkpoint)
    # a copy of the checkpoint without its last commit is what a driver lost at that moment leaves
    replay = os.path.join(scratch, "replay")
    shutil.copytree(checkpoint, replay, ignore=lambda d, names: [n for n in names if os.path.basename(d) == "commits" and n.strip(".").startswith("0")])
    _land(_lines(spark, "2", 4), folder, "b")
    streaming.stream_hourly_revenue(streaming.read_line_stream(spark, folder), table, replay)
    found = streaming.read_hourly_revenue(spark, table).collect()
    assert [r.order_count for r in found] == [7]


def test_damage_inside_a_workbook_stays_there(spark):
    good = build_workbook([["1", "A1", "MUG", 2, 45000.5, 1.5, 7, "Norway"]] * 50)
    files = [("good", good)]
    for i in range(60, len(good) - 60, 97):  # bytes flipped on purpose, all over the file
        files.append((f"bad{i}", good[:i] + bytes(b ^ 0x5A for b in good[i : i + 12]) + good[i + 12 :]))
    listing = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, length long, content binary")
    lines = decode_workbook_files(listing)
    assert lines.where("source_path = 'good' AND error IS NULL").count() == 50
    readable = {r.path: r.readable for r in validate_workbook_files(listing).collect()}
    errors = {r.source_path for r in lines.where("error IS NOT NULL").select("source_path").collect()}
    assert readable["good"] and len(readable) == len(files)
    assert errors == {p for p, ok in readable.items() if not ok} and errors


def test_histogram_of_a_very_large_spend(spark):
    at = dt.datetime(2025, 3, 1, 10)
    rows = [("1", "A", "MUG", 2_000_000_000, at, 20_000.0, 1.0, "Norway"), ("2", "A", "MUG", 1, at, 5.0, 2.0, "Norway")]
    from shopledger.operators.cleaning import clean_lines_light
    from shopledger.sources.conform import conform_invoice_lines

    found = customers.spend_histogram(clean_lines_light(conform_invoice_lines(spark.createDataFrame(rows, LOADED_SCHEMA)))).collect()
    assert len(found) == 50 and [r.customer_count for r in found if r.customer_count] == [1, 1]


def _sale(spark, invoice, customer, *times):
    rows = [(invoice, "A1", "MUG", 1, dt.datetime.fromisoformat(t), 2.5, customer, "Norway") for t in times]
    return spark.createDataFrame(rows, LOADED_SCHEMA)


def test_late_lines_join_visits_across_a_restart(spark, scratch):
    folder = os.path.join(scratch, "invoice_lines.parquet")
    _land(_sale(spark, "1", 7.0, "2025-03-01 08:00", "2025-03-01 08:00").union(_sale(spark, "2", 7.0, "2025-03-01 20:00")), folder, "a")
    visits = lambda: sorted((r.visit_start.hour, r.visit_end.hour, r.invoice_count, r.order_count) for r in jobs.stream_visits_job(spark, scratch).collect())
    assert visits() == [(8, 8, 1, 2), (20, 20, 1, 1)]
    _land(_sale(spark, "3", 7.0, "2025-03-01 14:00"), folder, "b")  # six hours from both
    assert visits() == visits() == [(8, 20, 3, 4)]


def test_lapses_are_reported_once_and_returns_follow(spark, scratch):
    folder = os.path.join(scratch, "invoice_lines.parquet")
    day = lambda d: d and d.isoformat()
    lapsed = lambda: sorted((r.customer_id, day(r.last_purchase_date), day(r.returned_on)) for r in jobs.stream_lapsed_customers_job(spark, scratch).collect())
    _land(_sale(spark, "1", 7.0, "2025-01-01 08:00").union(_sale(spark, "2", 8.0, "2025-04-02 08:00")), folder, "a")
    assert lapsed() == lapsed() == [(7, "2025-01-01", None)]
    _land(_sale(spark, "3", 7.0, "2025-06-01 08:00"), folder, "b")
    assert lapsed() == [(7, "2025-01-01", "2025-06-01")]
    table = storage.stream_path(spark, folder, "stream/purchase_dates")
    assert customer_streams.read_lapse_reports(spark, table).count() == 2
    _land(_sale(spark, "4", 7.0, "2025-03-10 08:00"), folder, "c")  # late: the silences are shorter than they looked
    assert lapsed() == []


def test_a_batch_run_and_the_stream_share_the_clean_table(spark, scratch):
    _land(_lines(spark, "1", 3), scratch, "invoice_lines")
    assert jobs.stream_clean_lines_job(spark, scratch).count() == 3
    assert storage.read_processed(spark, jobs.clean_path(spark, scratch)).count() == 3
    assert jobs.load_or_build_lines_job(spark, scratch).count() == 3
    jobs.clean_and_store_lines_job(spark, scratch)
    assert jobs.stream_clean_lines_job(spark, scratch).count() == 3  # rebuilt, not doubled
    assert jobs.stream_clean_lines_job(spark, scratch).count() == 3


def test_workbooks_are_ingested_once(spark, scratch):
    files = [(f"u/{i}.xlsx", dt.datetime(2025, 1, 1), 1, build_workbook([["1", "A1", "MUG", 2, 45000.5, 1.5, 7, "Norway"]] * 5)) for i in range(2)]
    listing = spark.createDataFrame(files + [("u/bad", dt.datetime(2025, 1, 1), 1, b"broken")], streaming.WORKBOOK_LISTING_SCHEMA)
    folder = os.path.join(scratch, "workbook_files.parquet")
    _land(listing.filter("path != 'u/1.xlsx'"), folder, "a")
    assert jobs.ingest_workbooks_job(spark, scratch).count() == jobs.ingest_workbooks_job(spark, scratch).count() == 5
    _land(listing.filter("path = 'u/1.xlsx'"), folder, "b")
    assert jobs.ingest_workbooks_job(spark, scratch).count() == 10
