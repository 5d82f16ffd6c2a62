import datetime as dt

from pyspark.sql import functions as F

from shopledger.operators import cleaning, customers, geography, insights, temporal
from shopledger.plans import runs
from shopledger.schema import LOADED_SCHEMA
from shopledger.sources.conform import conform_invoice_lines


def test_segments_compare_exact_spend(edge_raw):
    seg = {r.customer_id: r for r in customers.customer_segments(cleaning.clean_lines(edge_raw)).collect()}
    assert seg[1].total_spent == 1000 and seg[1].segment == "High Value"
    assert seg[2].total_spent == 100 and seg[2].segment == "Medium Value"
    assert abs(seg[3].total_spent - 99.99) < 1e-9 and seg[3].segment == "Low Value"
    assert abs(seg[4].total_spent - 5.004) < 1e-9 and seg[6].segment == "Low Value"


def test_retention_classes_and_lifespan(edge_raw):
    ret = {r.customer_id: r for r in customers.customer_retention(cleaning.clean_lines(edge_raw)).collect()}
    assert [ret[c].purchase_count for c in (1, 3, 4)] == [2, 2, 3]
    assert {ret[c].customer_type for c in (1, 3, 4)} == {"Occasional"}
    assert ret[2].customer_type == "One-time"
    assert ret[6].purchase_count == 0 and ret[6].customer_type == "Frequent"
    assert ret[1].customer_lifespan_days == 1
    assert ret[6].customer_lifespan_days is None
    assert ret[3].customer_lifespan_days == 0


def _raw_per_customer(spark, counts):
    """Made-up lines: customer i gets counts[i] one-unit lines at a price of 1."""
    base = dt.datetime(2025, 3, 1, 10, 0)
    rows = []
    for cust, n in enumerate(counts, start=1):
        for k in range(n):
            rows.append((f"{cust}{k:03d}", "A1", "THING", 1, base, 1.0, float(cust), "Ireland"))
    return conform_invoice_lines(spark.createDataFrame(rows, LOADED_SCHEMA))


def _lines_per_customer(spark, counts):
    return cleaning.clean_lines(_raw_per_customer(spark, counts))


def test_retention_boundaries(spark):
    lines = _lines_per_customer(spark, [1, 2, 5, 6, 20, 21])
    got = {r.customer_id: r.customer_type for r in customers.customer_retention(lines).collect()}
    assert got == {1: "One-time", 2: "Occasional", 3: "Occasional", 4: "Regular", 5: "Regular", 6: "Frequent"}
    retention = customers.customer_retention(lines)
    summary = {r.customer_type: r.customer_count for r in customers.retention_summary(retention).collect()}
    assert sum(summary.values()) == 6
    shares = customers.retention_shares(customers.retention_summary(customers.customer_retention(lines)))
    assert abs(sum(r.customer_pct for r in shares.collect()) - 100.0) < 1e-9


def test_histogram_equal_spend_and_bounds(spark):
    light = cleaning.clean_lines_light(_raw_per_customer(spark, [3, 3, 3]))
    h = customers.spend_histogram(light).orderBy("bin").collect()
    assert len(h) == 50
    assert sum(r.customer_count for r in h) == 3
    # all spend equal to 3: bounds widen to 2.5 .. 3.5, everyone in the middle bin
    assert h[25].customer_count == 3
    assert abs(h[0].bin_start - 2.5) < 1e-12 and abs(h[49].bin_end - 3.5) < 1e-9


def test_histogram_maximum_in_last_bin(spark):
    light = cleaning.clean_lines_light(_raw_per_customer(spark, [1, 2, 3, 51]))
    h = {r.bin: r.customer_count for r in customers.spend_histogram(light).collect()}
    assert (h[0], h[1], h[2], h[49]) == (1, 1, 1, 1)
    assert sum(h.values()) == 4


def test_histogram_empty(spark, edge_raw):
    light = cleaning.clean_lines_light(edge_raw.limit(0))
    assert customers.spend_histogram(light).count() == 0


def test_profile_and_matrix_agree(edge_raw):
    lines = cleaning.clean_lines(edge_raw)
    prof = {r.customer_id: r for r in customers.customer_profile(lines).collect()}
    assert prof[1].country_count == 2 and prof[4].country_count == 0
    matrix = customers.segment_retention_matrix(lines).collect()
    assert sum(r.customer_count for r in matrix) == len(prof) == 5


def test_top_customers_pairs_and_ties(spark):
    lines = _lines_per_customer(spark, [2, 2, 2, 1])
    top = customers.top_customers(lines, n=2).collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, 1), (2, 2)]
    spenders = customers.top_spenders(lines, n=10).collect()
    assert [r.customer_id for r in spenders] == [1, 2, 3, 4]


def test_high_value_share(edge_raw):
    assert customers.high_value_share(cleaning.clean_lines(edge_raw)).first().high_value_pct == 20.0
    assert customers.high_value_share(cleaning.clean_lines(edge_raw.limit(0))).first().high_value_pct == 0.0


def test_insights(edge_raw):
    lines = cleaning.clean_lines(edge_raw)
    best = temporal.best_sales_day(lines).collect()
    assert [(b.day_of_week, b.day_name, b.total_revenue) for b in best] == [(1, "Sunday", 500.0)]
    gap = geography.market_gap(lines).first()
    assert (gap.top_country, gap.second_country) == ("Norway", "Sweden")
    assert abs(gap.revenue_gap - 197.99) < 1e-9
    lead = insights.leaders(runs.summaries(lines)).first()
    assert lead.top_customer_spent == 1000 and lead.top_product == "Red T-light"
    assert lead.top_country == "Norway" and lead.peak_hour == 10
    one_country = lines.filter(F.col("country") == "Norway")
    assert geography.market_gap(one_country).count() == 0
    assert insights.leaders(runs.summaries(lines.limit(0))).count() == 0


def test_peak_hours_ties_by_hour_nulls_last(edge_raw):
    rows = temporal.peak_hours(cleaning.clean_lines(edge_raw)).collect()
    assert [(r.hour, r.order_count) for r in rows] == [(10, 3), (12, 3), (0, 1), (23, 1), (None, 1)]


def test_monthly_rows_add_up_to_the_customers_figures(edge_raw):
    more = [("2001", "20002", "BLUE MUG", 2, dt.datetime(2024, m, 5), 25.0, 2, c) for m in (1, 2, 3) for c in ("Norway", None)]
    lines = cleaning.clean_lines(edge_raw.union(edge_raw.sparkSession.createDataFrame(more, edge_raw.schema)))
    months = customers.customer_month_rows(lines)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(customers.customers_from_months(months)) == rows(customers.customer_rows(lines))
    assert rows(customers.customer_countries_from_months(months)) == rows(customers.customer_country_rows(lines))
