"""Ranks and running totals over all rows, worked out range by range.

A window without PARTITION BY runs in one task, and so does one partition value that
holds a third of all rows. Here the rows are sorted once and cut into ranges of about
equal size, wherever groups begin or end. Each range is worked out by its own task and
written; then one small row per range tells what the earlier ranges add to it.
The driver sees those rows only, as many as the session has shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hangar.sources.tables import stage


def _in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in order, with their place; its upper bits number the range, one per task of the sort."""
    place = F.monotonically_increasing_id()
    return df.orderBy(*order).withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33))


def running_totals(df: DataFrame, within: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``totals``: its sum over the group's rows up to and including this one.

    Rows with equal ``within`` values are a group, NULL being a value like others. ``order`` must
    leave no ties that matter. NULL amounts add nothing; a total of ones numbers the rows.
    """
    names = list(totals)
    up_to = Window.partitionBy("_range", *within).orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = _in_order(df, [F.col(c).asc_nulls_first() for c in within] + order)
    # No group is struct() of a constant, so that one path serves both cases.
    group = F.struct(*within) if within else F.struct(F.lit(0).alias("all"))
    rows = stage(placed.withColumns({n: F.sum(F.coalesce(c, F.lit(0))).over(up_to) for n, c in totals.items()}))
    ends = rows.groupBy("_range").agg(
        F.min_by(group, "_place").alias("_first"), F.max_by(group, "_place").alias("_last"),
        F.max_by(F.struct(*names), "_place").alias("_sums"))
    carried, open_group, sums = [], None, None
    for r in sorted(ends.collect(), key=lambda r: r["_range"]):
        goes_on = open_group is not None and r["_first"] == open_group
        if goes_on:
            carried.append((r["_range"], r["_first"], tuple(sums)))
        sums = [a + b for a, b in zip(r["_sums"], sums)] if goes_on and r["_first"] == r["_last"] else list(r["_sums"])
        open_group = r["_last"]
    if not carried:
        return rows.drop("_place", "_range")
    kinds = StructType([StructField("_carried_to", LongType()), ends.schema["_first"], ends.schema["_sums"]])
    before = df.sparkSession.createDataFrame(carried, kinds)
    added = F.when(group.eqNullSafe(F.col("_first")), F.col("_sums"))
    joined = rows.join(F.broadcast(before), F.col("_range") == F.col("_carried_to"), "left").withColumn("_before", added)
    return joined.select(*[c for c in df.columns if c not in names], *[
        (F.col(n) + F.coalesce(F.col("_before")[n], F.lit(0))).cast(rows.schema[n].dataType).alias(n) for n in names])


def global_rank(df: DataFrame, column: str, out: str, dense: bool = False) -> DataFrame:
    """Add ``out``: the rank of ``column`` over all rows, highest first, NULL last.

    ``dense`` gives ``dense_rank`` (no gaps after ties), otherwise ``rank``. Rows with the same
    value are spread over ranges like others, by a hash of the row.
    """
    value = F.col(column)
    by_value = Window.partitionBy("_range").orderBy(value.desc_nulls_last())
    placed = _in_order(df, [value.desc_nulls_last(), F.xxhash64(*df.columns)])
    rows = stage(placed.withColumn("_local", (F.dense_rank() if dense else F.rank()).over(by_value).cast("long")))
    ends = rows.groupBy("_range").agg(
        F.struct(F.min_by(value, "_place")).alias("_first"), F.struct(F.max_by(value, "_place")).alias("_last"),
        F.max("_local").alias("top"), F.count(F.lit(1)).alias("rows"))
    offsets, before, last, rank = [], 0, None, 0
    for r in sorted(ends.collect(), key=lambda r: r["_range"]):
        # ``rank`` is that of the last value so far: a range that goes on with it starts at the same rank.
        head = rank if last is not None and r["_first"][0] == last[0] else (rank if dense else before) + 1
        shift = head - 1 if dense else before
        offsets.append((r["_range"], head, shift))
        rank = head if r["top"] == 1 else shift + r["top"]
        before, last = before + r["rows"], r["_last"]
    if len(offsets) < 2:
        return rows.withColumn(out, F.col("_local")).drop("_place", "_range", "_local")
    known = df.sparkSession.createDataFrame(offsets, "_of long, _head long, _shift long")
    ranked = F.when(F.col("_local") == 1, F.col("_head")).otherwise(F.col("_shift") + F.col("_local"))
    return rows.join(F.broadcast(known), F.col("_range") == F.col("_of")).select(*df.columns, ranked.alias(out))
