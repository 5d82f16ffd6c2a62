import math

from tests.conftest import ts

from pyspark.sql import functions as F

from shopledger.operators import cleaning
from shopledger.schema import CLEAN_COLUMNS, LIGHT_COLUMNS


def test_conform_turns_nan_into_null(edge_raw):
    rows = edge_raw.collect()
    assert len(rows) == 17
    for r in rows:
        assert r.unit_price is None or not math.isnan(r.unit_price)
    assert edge_raw.schema["customer_id"].dataType.typeName() == "long"
    assert edge_raw.filter(F.col("customer_id").isNull()).count() == 2


def test_funnel_counts_each_rule(edge_raw):
    f = cleaning.cleaning_funnel(edge_raw).first()
    assert (f.initial_rows, f.after_customer, f.after_description, f.after_positive) == (17, 15, 13, 9)
    assert (f.light_rows, f.light_removed) == (11, 6)
    assert f.initial_rows >= f.after_customer >= f.after_description >= f.after_positive
    assert f.light_rows >= f.after_positive


def test_clean_lines_title_case_and_parts(edge_raw):
    lines = cleaning.clean_lines(edge_raw)
    assert lines.columns == list(CLEAN_COLUMNS)
    rows = {(r.invoice_no, r.description) for r in lines.collect()}
    assert ("1001", "Red T-light") in rows and ("1002", "Red T-light") in rows
    # spaces-only passes the description rule and is trimmed to ''
    assert ("1005", "") in rows
    first = lines.filter(F.col("invoice_no") == "1001").first()
    assert (first.year, first.month, first.day_of_week, first.hour, first.day_name) == (2023, 12, 1, 23, "Sunday")
    loose = lines.filter(F.col("invoice_no").isNull()).first()
    assert loose.year is None and loose.day_name is None and loose.invoice_date is None


def test_light_profile_keeps_raw_descriptions(edge_raw):
    light = cleaning.clean_lines_light(edge_raw)
    assert light.columns == list(LIGHT_COLUMNS)
    descs = sorted((r.description is None, r.description or "") for r in light.collect())
    assert (True, "") in descs and (False, "") in descs and (False, " RED T-LIGHT ") in descs
    assert light.count() == 11


def test_single_steps_and_header_mapping(spark, edge_raw):
    from shopledger.sources.conform import WORKBOOK_COLUMNS, conform_invoice_lines

    named = edge_raw.toDF(*WORKBOOK_COLUMNS.keys())
    again = conform_invoice_lines(named, columns=WORKBOOK_COLUMNS)
    assert again.columns == edge_raw.columns and again.count() == edge_raw.count()
    lines = cleaning.clean_lines(edge_raw)
    cats = {r.category for r in cleaning.with_category(lines).collect()}
    assert cats == {"POST", "BANK"}
    months = {r.year_month for r in cleaning.with_year_month(lines).collect()}
    assert months == {"2023-12", "2024-01", "2024-02", None}
    days = {r.day_name for r in cleaning.with_day_name(edge_raw).collect()}
    assert "Sunday" in days and None in days


def test_returns_and_repeated_lines(edge_raw):
    from shopledger.operators import returns

    r = returns.returns_summary(edge_raw).collect()
    assert [(x.year, x.month, x.cancelled_lines, x.returned_units, x.returned_value, x.customers) for x in r] == [
        (2024, 3, 1, 10, 500.0, 1)
    ]
    d = returns.repeated_lines(edge_raw).first()
    # the two voucher lines of invoice 1006 are the only identical pair
    assert (d.total_rows, d.distinct_rows, d.repeated_groups, d.extra_copies) == (17, 16, 1, 1)
    assert abs(d.extra_value - 0.002) < 1e-12


def test_inconsistent_invoices(spark, edge_raw):
    from shopledger.operators import quality

    assert quality.inconsistent_invoices(edge_raw).count() == 0
    # made-up lines: invoice 9 has two customers and two countries
    extra = conform_rows(spark, [
        ("9", "A", "X", 1, ts("2025-01-01 10:00"), 1.0, 1.0, "Ireland"),
        ("9", "B", "Y", 1, ts("2025-01-01 10:00"), 1.0, 2.0, "France"),
    ])
    rows = quality.inconsistent_invoices(edge_raw.unionByName(extra)).collect()
    assert [(r.invoice_no, r.lines, r.customers, r.times, r.countries) for r in rows] == [("9", 2, 2, 1, 2)]


def conform_rows(spark, rows):
    from shopledger.schema import LOADED_SCHEMA
    from shopledger.sources.conform import conform_invoice_lines

    return conform_invoice_lines(spark.createDataFrame(rows, LOADED_SCHEMA))
