"""Matching what production will deliver with what customers wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.functions.ranges import running_totals


def _units(column: str = "quantity"):
    return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("long")


def allocate_production_to_orders(production_orders: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Serve active sales orders of each product from the units now in production, by delivery deadline.

    Orders are intervals on the running total of demand, and what is in production reaches up to some
    point of it: an order is covered as far as its interval lies below that point. The supply travels
    as a first row of its product, so a product with a third of all orders needs no join and is worked
    out by several tasks. Orders without a deadline come last, orders without a product get nothing.
    """
    supply = (
        production_orders.filter(F.col("status").isin("planned", "in_progress") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(_units()).alias("_made"))
    )
    orders = sales_orders.filter(F.col("status") == "active").select(
        "order_id", "product_id", "delivery_deadline", "quantity", _units().alias("_needed"))
    rows = orders.withColumn("_order", F.lit(True)).unionByName(
        supply.withColumn("_order", F.lit(False)), allowMissingColumns=True)
    queue = [F.col("_order"), F.col("delivery_deadline").asc_nulls_last(), F.col("order_id")]
    totals = running_totals(rows, ["product_id"], queue, {"_supply": F.col("_made"), "_demand": F.col("_needed")})
    left = F.col("_supply") - (F.col("_demand") - F.col("_needed"))
    covered = F.greatest(F.lit(0), F.least(F.col("_needed"), left))
    return totals.filter("_order").select(
        "order_id", "product_id", "delivery_deadline", "quantity",
        covered.cast("long").alias("covered_units"), (F.col("_needed") - covered).cast("long").alias("short_units"))


ALLOCATE_PRODUCTION_TO_ORDERS_SQL = """
with s as (select product_id, sum(greatest(coalesce(quantity, 0), 0)) as made from production_orders
           where status in ('planned', 'in_progress') group by 1),
d as (select *, greatest(coalesce(quantity, 0), 0) as needed from sales_orders where status = 'active'),
r as (select d.*, coalesce(s.made, 0) as made,
             sum(needed) over (partition by d.product_id order by delivery_deadline asc nulls last, order_id
                               rows between unbounded preceding and current row) as demand
      from d left join s on d.product_id = s.product_id)
select order_id, product_id, delivery_deadline, quantity,
       cast(greatest(0, least(needed, made - demand + needed)) as bigint) as covered_units,
       cast(needed - greatest(0, least(needed, made - demand + needed)) as bigint) as short_units
from r
"""
