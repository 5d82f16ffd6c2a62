"""Typing rules of the text export.  The rows are made up for the test."""

import datetime as dt
from shopledger.schema import EXPORT_SCHEMA
from shopledger.sources.conform import conform_export_rows, export_value_errors

ROWS = [
    # good row, customer with '.0', quantity with a leading space
    ("6000000", "89245G", "WOVEN PEG BAG", " 2", "2025-01-01 16:10:00", "5.11", "100177.0", "Germany"),
    # missing values: '' and 'nan' in any case, spaces only
    ("6000001", "", "", "", "", "NaN", "nan", ""),
    ("6000002", "X1", "Y", "3.00", "  ", "1e-3", "  ", "France"),
    # failing values
    ("6000003", "X2", "Y", "3 pcs", "2025-01-01 10:00:00", "1.0", "1", "Spain"),
    ("6000004", "X3", "Y", "1", "2025-02-30 10:00:00", "2,55", "1", "Spain"),
    ("6000005", "X4", "Y", "1", "21/10/2025 14:21", "£2.10", "C-20345", "Spain"),
    ("6000006", "X5", "Y", "-4", "yesterday", "N/A", "1.5e", "Spain"),
    ("6000007", "X6", "Y", "1", "2025-01-01 10:00:00", "1.2.3", "12", "Spain"),
]


def test_typed_rows_and_quarantine(spark):
    typed, quarantine = conform_export_rows(spark.createDataFrame(ROWS, EXPORT_SCHEMA))
    got = {r.invoice_no: r for r in typed.collect()}
    assert set(got) == {"6000000", "6000001", "6000002"}
    g = got["6000000"]
    assert (g.quantity, g.unit_price, g.customer_id) == (2, 5.11, 100177)
    assert g.invoice_ts == dt.datetime(2025, 1, 1, 16, 10)
    m = got["6000001"]
    assert m.stock_code is None and m.description is None and m.country is None
    assert m.quantity is None and m.unit_price is None and m.customer_id is None and m.invoice_ts is None
    assert got["6000002"].quantity == 3 and got["6000002"].unit_price == 0.001
    q = {r.invoice_no: sorted(r.failed_columns) for r in quarantine.collect()}
    assert q == {
        "6000003": ["quantity"],
        "6000004": ["invoice_ts", "unit_price"],
        "6000005": ["customer_id", "invoice_ts", "unit_price"],
        "6000006": ["customer_id", "invoice_ts", "unit_price"],
        "6000007": ["unit_price"],
    }


def test_value_errors_per_column(spark):
    errs = {r.column_name: r for r in export_value_errors(spark.createDataFrame(ROWS, EXPORT_SCHEMA)).collect()}
    assert len(errs) == 8
    assert (errs["stock_code"].missing_count, errs["stock_code"].invalid_count) == (1, 0)
    assert (errs["quantity"].missing_count, errs["quantity"].invalid_count, errs["quantity"].min_invalid) == (1, 1, "3 pcs")
    assert (errs["unit_price"].missing_count, errs["unit_price"].invalid_count) == (1, 4)
    assert errs["unit_price"].min_invalid == "1.2.3"
    assert (errs["customer_id"].missing_count, errs["customer_id"].invalid_count) == (2, 2)
    assert errs["invoice_ts"].invalid_count == 3 and errs["invoice_ts"].min_invalid == "2025-02-30 10:00:00"
    assert errs["country"].min_invalid is None
