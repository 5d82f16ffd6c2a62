import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopledger.schema import LOADED_SCHEMA
from shopledger.sources.conform import conform_invoice_lines


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopledger-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shopledger-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopledger-test-")


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


NAN = float("nan")

# Invoice lines made up for the tests, exercising every cleaning rule and edge case.
EDGE_ROWS = [
    ("1001", "10001A", " RED T-LIGHT ", 10, ts("2023-12-31 23:59"), 50.0, 1.0, "Norway"),
    ("1002", "10001A", "red t-light", 10, ts("2024-01-01 00:01"), 50.0, 1.0, "Sweden"),
    ("1003", "20002", "BLUE MUG", 4, ts("2024-01-02 10:00"), 25.0, 2.0, "Norway"),
    ("1004", "20002", "BLUE MUG XL", 3, ts("2024-01-02 10:30"), 30.0, 3.0, "Norway"),
    ("1004", "POST", "POSTAGE", 1, ts("2024-01-02 10:30"), 9.99, 3.0, "Norway"),
    ("1005", "BANK FEE", "  ", 1, ts("2024-02-29 12:00"), 5.0, 4.0, None),
    ("1006", "gift_1", "VOUCHER", 2, ts("2024-02-29 12:00"), 0.001, 4.0, None),
    ("1006", "gift_1", "VOUCHER", 2, ts("2024-02-29 12:00"), 0.001, 4.0, None),
    ("C1007", "10001A", "RED T-LIGHT", -10, ts("2024-03-01 09:00"), 50.0, 1.0, "Norway"),
    ("1008", "20002", "BLUE MUG", 1, ts("2024-03-01 09:00"), 0.0, 2.0, "Norway"),
    ("1009", "20002", "BLUE MUG", 0, ts("2024-03-01 09:00"), 25.0, 2.0, "Norway"),
    ("1010", "20002", "BLUE MUG", 1, ts("2024-03-01 09:00"), 25.0, None, "Norway"),
    ("1011", "30003", None, 1, ts("2024-03-02 15:00"), 7.0, 5.0, "Sweden"),
    ("1012", "30003", "", 1, ts("2024-03-02 15:00"), 7.0, 5.0, "Sweden"),
    (None, None, "LOOSE ITEM", 1, None, 2.0, 6.0, "Sweden"),
    ("1013", "20002", "BLUE MUG", 1, ts("2024-03-03 11:00"), NAN, 2.0, "Norway"),
    ("1014", "20002", "BLUE MUG", 1, ts("2024-03-03 11:00"), 25.0, NAN, "Norway"),
]


@pytest.fixture()
def edge_raw(spark):
    return conform_invoice_lines(spark.createDataFrame(EDGE_ROWS, LOADED_SCHEMA))
