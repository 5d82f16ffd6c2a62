"""Reach, purchase sequences, seasonal parts and near names against plain computations."""

import datetime as dt
import random
from itertools import product

import pytest

from shopledger.operators import catalogue, reach, seasons, sequences

START = dt.date(2024, 1, 1)


def _store(df, name):
    """Keeps a small table as rows, where a job would write it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_reach_of_any_period(spark):
    pick = random.Random(1)
    sales = [(START + dt.timedelta(pick.choice([0, 1, 2, 5, 40, 41])), pick.randrange(300)) for _ in range(900)]
    lines = spark.createDataFrame([(d, c, dt.datetime.combine(d, dt.time())) for d, c in sales], "invoice_date date, customer_id long, invoice_ts timestamp_ntz")
    days = _store(reach.daily_reach(lines.union(lines)), "days")
    found = {r.invoice_date: r.approx_customers for r in reach.customer_reach(days).collect()}
    assert sorted(found) == [START + dt.timedelta(i) for i in range(42)]
    for day, customers in found.items():
        exact = len({c for d, c in sales if 0 <= (day - d).days < 28})
        assert customers == pytest.approx(exact, rel=0.1) if exact else customers == 0
    asked = reach.reach_between(days, "2024-01-02", "2024-01-03").first()[0]
    assert asked == pytest.approx(len({c for d, c in sales if 1 <= (d - START).days <= 2}), rel=0.1)
    assert reach.customer_reach(days.limit(0)).count() == 0


def test_sequences_equal_those_of_all_orders(spark):
    pick = random.Random(2)
    rows = [(c, pick.choice("ABCD"), START + dt.timedelta(pick.randrange(6))) for c in range(20) for _ in range(6)]
    lines = spark.createDataFrame([(*r, dt.datetime.combine(r[2], dt.time())) for r in rows], "customer_id long, stock_code string, invoice_date date, invoice_ts timestamp_ntz")
    found = sequences.purchase_sequences(_store(sequences.purchase_dates(lines), "dates"), _store, min_support=0.3)

    def follows(customer, wanted):
        done = dt.date.min
        for code in wanted:
            later = [d for c, s, d in rows if c == customer and s == code and d > done]
            if not later:
                return False
            done = min(later)
        return True

    expected = {}
    for length in range(2, 7):
        for wanted in product("ABCD", repeat=length):
            count = sum(follows(c, wanted) for c in range(20))
            if count >= 6:
                expected[wanted] = (count, count / 20)
    assert {tuple(r.sequence): (r.customer_count, r.support) for r in found.collect()} == expected
    assert max(map(len, expected)) > 2


def test_only_sequences_that_can_grow_are_followed(spark):
    bought = [(c, code, START + dt.timedelta(day)) for c in range(20) for day, code in enumerate("ABC" if c < 10 else "XY")]
    lines = spark.createDataFrame([(*r, dt.datetime.combine(r[2], dt.time())) for r in bought], "customer_id long, stock_code string, invoice_date date, invoice_ts timestamp_ntz")
    rows = {}

    def store(df, name):
        stored = _store(df, name)
        rows[name] = stored.count()
        return stored

    found = sequences.purchase_sequences(store(sequences.purchase_dates(lines), "dates"), store, min_support=0.3)
    assert {"".join(r.sequence): r.customer_count for r in found.collect()} == dict.fromkeys(["AB", "AC", "BC", "XY", "ABC"], 10)
    assert {name: n for name, n in rows.items() if name.startswith("followers")} == {"followers_of_2": 10}


def _days(change=lambda day, revenue: revenue):
    """Two made-up years of daily revenue with weekdays, a summer peak, growth and noise."""
    pick = random.Random(3)
    for i in range(731):
        day = START + dt.timedelta(i)
        revenue = 1000 + 0.3 * i + 200 * (day.weekday() < 5) + 300 * (day.month in (6, 7)) + pick.gauss(0, 60)
        yield day, change(day, revenue)


def _parts(spark, days):
    rows = seasons.seasonal_profile(spark.createDataFrame(list(days), "invoice_date date, total_revenue double")).collect()
    for r in rows:
        assert r.trend + r.weekday_part + r.yearly_part + r.remainder == pytest.approx(r.revenue)
    weekdays = {r.invoice_date.weekday(): r.weekday_part for r in rows}
    assert sum(weekdays.values()) == pytest.approx(0, abs=1e-6)
    mean = lambda values: sum(values) / len(values)
    december = mean([r.yearly_part for r in rows if r.invoice_date.month == 12]) - mean([r.yearly_part for r in rows if r.invoice_date.month < 12])
    return rows, weekdays, december


def test_seasonal_parts_follow_what_changes(spark):
    days = list(_days())
    mean = sum(r for _, r in days) / len(days)
    rows, weekdays, december = _parts(spark, days)
    assert len(rows) == 731
    _, more, _ = _parts(spark, [(d, r + mean * (d.weekday() == 2)) for d, r in days])
    above = lambda parts: parts[2] - (sum(parts.values()) - parts[2]) / 6
    assert above(more) - above(weekdays) == pytest.approx(mean, rel=0.1)
    _, _, raised = _parts(spark, [(d, r + mean * (d.month == 12)) for d, r in days])
    assert raised - december == pytest.approx(mean, rel=0.2)
    _, spiked, _ = _parts(spark, [(d, r * (100 if i == 400 else 1)) for i, (d, r) in enumerate(days)])
    assert all(abs(spiked[w] - weekdays[w]) < 0.1 * mean for w in weekdays)


def test_seasonal_parts_of_few_days(spark):
    few = spark.createDataFrame([(START, 5.0), (START + dt.timedelta(3), 9.0)], "invoice_date date, total_revenue double")
    assert [r.revenue for r in seasons.seasonal_profile(few).orderBy("invoice_date").collect()] == [5.0, 0.0, 0.0, 9.0]
    assert seasons.seasonal_profile(few.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_a_comparison_of_all(spark):
    pick = random.Random(4)
    names = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 12))) for _ in range(250)}
    found = catalogue.near_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    pairs = {frozenset((r.name, r.other_name)): r.distance for r in found}
    assert len(pairs) == len(found)
    assert pairs == {frozenset((a, b)): _edits(a, b) for a in names for b in names if a < b and _edits(a, b) <= 2}
