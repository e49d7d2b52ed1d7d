"""Where production orders wait for their line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import pct


def order_waiting_days(production_orders: DataFrame) -> DataFrame:
    """Production orders with ``open_days`` and ``waiting_days``, the part of them lost to other orders on the line.

    A line with m open orders works on each for 1/m of the day, so each waits for the rest of it. The days on
    which orders start or end are swept once per line: between two of them m stays the same, and the
    waiting time so far is a running total. An order's own waiting time is the difference of that total between
    its start and its end. Orders are reduced to counts per line and day first, so a line may hold any share of them.
    Left out are cancelled orders, and those that lack a line or a date or end before they start.
    """
    orders = production_orders.filter(
        F.col("production_line_id").isNotNull() & (F.col("end_date") >= F.col("start_date"))
        & (F.col("status").isNull() | (F.col("status") != "cancelled"))).withColumn("_stop", F.date_add("end_date", 1))
    events = orders.select("production_line_id", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("_stop").alias("day"), F.lit(-1).alias("change")))).alias("e"))
    days = events.groupBy("production_line_id", F.col("e.day").alias("day")).agg(F.sum("e.change").alias("change"))
    by_day = Window.partitionBy("production_line_id").orderBy("day")
    swept = days.withColumns({"open": F.sum("change").over(by_day), "days": F.datediff(F.lead("day").over(by_day), "day")})
    lost = F.when(F.col("open") > 1, F.col("days") * (F.col("open") - 1) / F.col("open")).otherwise(0.0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    waited = swept.withColumn("lost", lost).select(
        F.col("production_line_id").alias("_line"), F.col("day").alias("_day"), F.coalesce(F.sum("lost").over(before), F.lit(0.0)).alias("_waited"))
    start, stop = waited.alias("start"), waited.alias("stop")
    return (
        orders.join(start, (F.col("production_line_id") == F.col("start._line")) & (F.col("start_date") == F.col("start._day")))
        .join(stop, (F.col("production_line_id") == F.col("stop._line")) & (F.col("_stop") == F.col("stop._day")))
        .select(*production_orders.columns, F.datediff("_stop", "start_date").alias("open_days"),
                (F.col("stop._waited") - F.col("start._waited")).alias("waiting_days")))


def production_bottlenecks(production_orders: DataFrame) -> DataFrame:
    """Waiting time per production line and product, with its share of all waiting time on the line.

    See ``order_waiting_days`` for how it is counted. The share is NULL on a line where nothing waits.
    """
    waiting = order_waiting_days(production_orders).groupBy("production_line_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("open_days").alias("open_days"),
        F.sum("waiting_days").cast("decimal(28,2)").alias("waiting_days"))
    line = Window.partitionBy("production_line_id")
    return waiting.withColumn("share_of_line_pct", pct(F.col("waiting_days"), F.sum("waiting_days").over(line)))
