"""Ranks over sorted ranges equal those over one window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hangar.functions.ranges import _in_order, global_rank, running_totals


@pytest.fixture(params=[1, 3, 8])
def ranges(spark, request):
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(request.param)}
    old = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield request.param
    for n, v in old.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("dense", [True, False])
def test_parallel_ranges_match_single_window(spark, dense, ranges):
    rng = random.Random(ranges)
    # Many ties, a heavy repeated value, NULLs and negative values.
    vals = [(i, None if i % 17 == 0 else float(rng.choice([5, 5, 5, 5, 7, -3] + list(range(60)))))
            for i in range(3000)]
    df = spark.createDataFrame(vals, "id long, v double")
    fn = F.dense_rank() if dense else F.rank()
    want = {r.id: r.r for r in df.select("id", fn.over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r")).collect()}
    got = {r.id: r.r for r in global_rank(df, "v", "r", dense=dense).collect()}
    assert got == want


def test_all_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert sorted(r.r for r in global_rank(df, "v", "r", dense=True).collect()) == [1, 1]
    empty = spark.createDataFrame([], "id long, v double")
    assert global_rank(empty, "v", "r").count() == 0


def test_decimal_values_rank_exactly(spark):
    from decimal import Decimal
    # Two decimals that are equal as doubles still rank apart.
    df = spark.createDataFrame([(1, Decimal("10000000000000000.01")), (2, Decimal("10000000000000000.02")),
                                (3, Decimal("5.00"))], "id long, v decimal(38,2)")
    assert {r.id: r.r for r in global_rank(df, "v", "r", dense=True).collect()} == \
        {2: 1, 1: 2, 3: 3}


def test_hot_value_is_spread_over_ranges(spark, ranges):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("v"))
    sizes = [r["count"] for r in _in_order(df, [F.col("v").desc(), F.xxhash64("id")]).groupBy("_range").count().collect()]
    assert len(sizes) == ranges and max(sizes) < 2 * 3000 / ranges


def test_row_numbers_within_groups_match_window(spark, ranges):
    rng = random.Random(5)
    # One partition holds a third of the rows; values tie often; NULL values and NULL partitions occur.
    rows = []
    for i in range(4000):
        part = "hot" if i % 3 == 0 else (None if i % 101 == 0 else f"p{i % 7}")
        value = None if i % 13 == 0 else float(rng.choice([1, 1, 2, 3] + list(range(40))))
        name = None if i % 97 == 0 else f"c{rng.randrange(3000):04d}-{i}"
        rows.append((i, part, value, name))
    df = spark.createDataFrame(rows, "id long, part string, v double, name string")
    w = Window.partitionBy("part").orderBy(F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last())

    def numbers(result):
        # Rows tied on value and name may take their numbers in any order: compare per tie group.
        groups = {}
        for r in result.collect():
            groups.setdefault((r.part, r.v, r.name), set()).add(r.n)
        return groups

    want = numbers(df.select("part", "v", "name", F.row_number().over(w).alias("n")))
    got = numbers(running_totals(df, ["part"], [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last()], {"n": F.lit(1)}))
    assert got == want
