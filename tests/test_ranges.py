"""Ranks and running totals over sorted ranges equal those of one plain pass."""

import random

import pytest
from pyspark.sql import functions as F

from hangar.functions.ranges import global_rank, running_totals


@pytest.fixture()
def many_ranges(spark):
    # Small ranges, so that groups and ties cross their borders.
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    old = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in old.items():
        spark.conf.set(n, v)


def _rows():
    rng = random.Random(3)
    # One group holds most rows, one value a third of them; NULLs in both columns.
    groups = ["hot"] * 6 + ["a", "b", None]
    return [(i, rng.choice(groups), rng.choice([5, 5, None, rng.randrange(40)])) for i in range(700)]


def test_running_totals_carry_over_ranges(spark, many_ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, kind string, amount long").repartition(4)
    got = running_totals(df, ["kind"], [F.col("id").desc()], {"so_far": F.col("amount"), "nth": F.lit(1)})
    assert got.columns == ["id", "kind", "amount", "so_far", "nth"]
    sums = {}
    expected = set()
    for i, kind, amount in sorted(rows, reverse=True, key=lambda r: r[0]):
        total, n = sums.get(kind, (0, 0))
        sums[kind] = (total + (amount or 0), n + 1)
        expected.add((i, kind, amount, *sums[kind]))
    assert {tuple(r) for r in got.collect()} == expected


def test_running_totals_of_all_rows_and_of_none(spark, many_ranges):
    df = spark.createDataFrame([(i,) for i in range(200)], "id long")
    got = running_totals(df, [], [F.col("id")], {"nth": F.lit(1)})
    assert all(r.nth == r.id + 1 for r in got.collect())
    assert running_totals(df.filter("id < 0"), [], [F.col("id")], {"nth": F.lit(1)}).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_ranks_of_ties_across_ranges(spark, many_ranges, dense):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, kind string, amount long")
    values = sorted((r[2] for r in rows if r[2] is not None), reverse=True) + [None] * sum(r[2] is None for r in rows)
    ranks = {v: n for n, v in reversed(list(enumerate(dict.fromkeys(values) if dense else values, 1)))}
    got = global_rank(df, "amount", "place", dense=dense).collect()
    assert len(got) == len(rows)
    assert all(r.place == ranks[r.amount] for r in got)
