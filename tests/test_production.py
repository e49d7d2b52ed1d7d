"""Waiting times against a count of every single day."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from hangar.operators.production import order_waiting_days, production_bottlenecks

SCHEMA = "prod_order_id long, production_line_id long, product_id long, start_date date, end_date date, status string"


def test_waiting_days_equal_a_count_day_by_day(spark):
    rng = random.Random(6)
    first = dt.date(2026, 1, 1)
    rows = []
    for i in range(400):
        start = first + dt.timedelta(rng.randrange(200))
        rows.append((i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([5, 6, None]), rng.choice([start, start, start, None]),
                     rng.choice([None, *[start + dt.timedelta(rng.randrange(-2, 12)) for _ in range(6)]]), rng.choice(["completed", "cancelled", None])))
    df = spark.createDataFrame(rows, SCHEMA)
    valid = [r for r in rows if r[1] and r[3] and r[4] and r[4] >= r[3] and r[5] != "cancelled"]
    days = {r[0]: [r[3] + dt.timedelta(d) for d in range((r[4] - r[3]).days + 1)] for r in valid}
    busy = Counter((r[1], d) for r in valid for d in days[r[0]])
    want = {r[0]: sum(1 - 1 / busy[r[1], d] for d in days[r[0]]) for r in valid}
    got = {r.prod_order_id: r for r in order_waiting_days(df).collect()}
    assert set(got) == set(want)
    assert all(r.waiting_days == pytest.approx(want[i]) and r.open_days == len(days[i]) for i, r in got.items())
    totals = defaultdict(float)
    for r in valid:
        totals[r[1], r[2]] += want[r[0]]
    report = production_bottlenecks(df).collect()
    assert {(r.production_line_id, r.product_id) for r in report} == set(totals)
    assert all(float(r.waiting_days) == pytest.approx(totals[r.production_line_id, r.product_id], abs=0.01) for r in report)
    shares = defaultdict(float)
    for r in report:
        shares[r.production_line_id] += r.share_of_line_pct or 0
    assert all(s == pytest.approx(100, abs=0.1) for s in shares.values())
