import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators import deliveries, temporal
from shopledger.operators.cleaning import clean_lines
from shopledger.sources import tables
from shopledger.sources.conform import conform_invoice_lines
from shopledger.streaming import deliveries as streams
from shopledger.streaming import jobs as streaming
from tests.conftest import ts

# Deliveries made up for the tests: (delivery, invoice, code, quantity).
MUG, CUP = "20002", "20003"
SENT = [
    (1, "1", MUG, 2), (1, "1", MUG, 2), (1, "2", CUP, 5), (1, None, MUG, 1),
    (2, "1", MUG, 2), (2, "1", CUP, 1), (2, None, MUG, 1),
    (3, "2", CUP, 0), (3, "1", MUG, 2), (3, "1", CUP, 1),
]


def _delivered(spark, sent=SENT):
    rows = [(d, i, code, "CUP", n, ts("2024-01-02 10:00"), 2.5, 7.0, "Norway") for d, i, code, n in sent]
    return spark.createDataFrame(rows, streams.DELIVERED_SCHEMA)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changes_of_resent_invoices(spark):
    changes = deliveries.table_changes(conform_invoice_lines(_delivered(spark), keep=("delivery_no",)))
    found = {(r.delivery_no, r.invoice_no, r.stock_code, r.quantity): r.copies_change for r in changes.collect()}
    assert found == {
        (1, "1", MUG, 2): 2, (1, "2", CUP, 5): 1, (1, None, MUG, 1): 1,
        (2, "1", MUG, 2): -1, (2, "1", CUP, 1): 1, (2, None, MUG, 1): 1,
        (3, "2", CUP, 5): -1, (3, "2", CUP, 0): 1,
    }
    assert deliveries.table_changes(conform_invoice_lines(_delivered(spark, []), keep=("delivery_no",))).count() == 0


def test_refreshed_monthly_sales_equal_rebuilt_ones(spark, data_root):
    lines = conform_invoice_lines(tables.read_line_deliveries(spark, f"{data_root}/sf0.001"), keep=("delivery_no",))
    refreshed = deliveries.monthly_sales_by_delivery(deliveries.table_changes(lines)).persist()
    for (number,) in lines.select("delivery_no").distinct().collect():
        so_far = lines.filter(F.col("delivery_no") <= number)
        highest = F.max("delivery_no").over(Window.partitionBy("invoice_no"))
        stored = so_far.withColumn("highest", highest).filter(F.col("invoice_no").isNull() | (F.col("delivery_no") == F.col("highest")))
        rebuilt = temporal.monthly_sales(clean_lines(stored))
        assert _multiset(deliveries.monthly_sales_after(refreshed, number)) == _multiset(rebuilt)


def test_order_of_arrival_and_restarts_change_nothing(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "lines")

    def arrive(sent):
        _delivered(spark, sent).coalesce(1).write.mode("append").parquet(landing)
        stream = streaming.read_line_stream(spark, landing, max_files_per_trigger=1, schema=streams.DELIVERED_SCHEMA)
        streams.apply_deliveries(stream, table, f"{table}_checkpoint", compact_every=2)

    for number in (3, 1, 2):
        arrive([x for x in SENT if x[0] == number])
    found = lambda: sorted((r.delivery_no, r.invoice_no or "", r.stock_code, r.quantity) for r in streams.read_delivered_lines(spark, table).collect())
    expected = [(1, "", MUG, 1), (2, "", MUG, 1), (3, "1", MUG, 2), (3, "1", CUP, 1)]
    assert found() == sorted(expected)
    arrive([x for x in SENT if x[:2] == (1, "2")])  # an old version again
    assert found() == sorted(expected)
    assert os.path.isdir(f"{table}_snapshots/upto=1")
