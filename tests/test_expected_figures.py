"""Figures worked out by hand from the few lines in ``conftest.EDGE_ROWS``."""

import pytest

from shopledger.operators import customers, products, quality, temporal
from shopledger.operators.cleaning import clean_lines, clean_lines_light


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_segment_shares(edge_raw):
    summary = customers.segment_summary(customers.customer_segments(clean_lines(edge_raw)))
    assert _rows(customers.segment_shares(summary)) == [("High Value", 1, 20.0), ("Low Value", 3, 60.0), ("Medium Value", 1, 20.0)]


def test_sales_over_time(edge_raw):
    assert _rows(temporal.monthly_trend(clean_lines_light(edge_raw))) == [
        ("2023-12", 500.0, 1),
        ("2024-01", 699.99, 3),
        ("2024-02", 5.004, 1),
        ("2024-03", 14.0, 1),
    ]
    assert _rows(temporal.weekday_hour_sales(clean_lines(edge_raw))) == [
        (1, 23, 500.0, 1),
        (2, 0, 500.0, 1),
        (3, 10, 199.99, 3),
        (5, 12, 5.004, 3),
    ]


def test_best_sellers(edge_raw):
    assert products.top_products_revenue(clean_lines(edge_raw)).first().total_revenue == 1190.0
    light = clean_lines_light(edge_raw)
    assert _rows(products.top_products_by_quantity_light(light, 4)) == [
        (1, "10001A", " RED T-LIGHT ", 10, 500.0),
        (2, "10001A", "red t-light", 10, 500.0),
        (3, "20002", "BLUE MUG", 4, 100.0),
        (4, "gift_1", "VOUCHER", 4, 0.004),
    ]
    assert _rows(products.top_descriptions(light, 3)) == [(1, " RED T-LIGHT ", 10), (2, "red t-light", 10), (3, "BLUE MUG", 4)]


def test_names_written_several_ways(spark, edge_raw):
    assert _rows(quality.product_name_variants(edge_raw)) == [("10001A", 3, 1, 3), ("20002", 2, 2, 7)]
    countries = spark.createDataFrame([(c,) for c in ("germany", "GERMANY ", "Germany", "Germany", "Norway", None)], "country string")
    assert _rows(quality.country_spellings(countries)) == [
        ("germany", "GERMANY ", 1, 3),
        ("germany", "Germany", 2, 3),
        ("germany", "germany", 1, 3),
    ]
