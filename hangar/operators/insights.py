"""Delivery performance, lead-time percentiles and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import days_between, month_start, pct


def on_time_delivery_by_contractor_month(sales_orders: DataFrame) -> DataFrame:
    """On-time rate per customer and deadline month over orders with both dates."""
    delivered = sales_orders.filter(F.col("delivery_deadline").isNotNull()
                                    & F.col("actual_delivery_date").isNotNull())
    return (
        delivered.groupBy("contractor_id", month_start("delivery_deadline").alias("deadline_month"))
        .agg(F.count(F.lit(1)).alias("delivered"),
             F.count_if(F.col("actual_delivery_date") <= F.col("delivery_deadline")).cast("long").alias("on_time"))
        .withColumn("on_time_pct", pct(F.col("on_time"), F.col("delivered")))
    )


ON_TIME_DELIVERY_BY_CONTRACTOR_MONTH_SQL = """
select contractor_id, cast(date_trunc('month', delivery_deadline) as date) as deadline_month,
       count(*) as delivered,
       count(*) filter (where actual_delivery_date <= delivery_deadline) as on_time,
       cast(round(cast(count(*) filter (where actual_delivery_date <= delivery_deadline) as decimal(20,0)) * 100
                  / cast(count(*) as decimal(20,0)), 2) as double) as on_time_pct
from sales_orders where delivery_deadline is not null and actual_delivery_date is not null
group by 1, 2
"""


def supplier_lead_time_percentiles(purchase_orders: DataFrame, components: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of lead time per supplier.

    ``percentile_disc`` keeps a count per distinct lead time in each group, so
    the state stays small even for a supplier with a large share of orders,
    and partial aggregation happens before the shuffle.
    """
    lead = days_between("delivery_date", "order_date")
    po = purchase_orders.select("component_id", lead.alias("lead")).filter(F.col("lead").isNotNull())
    comp = components.select(F.col("component_id").alias("_comp"), "supplier_id")
    return (
        po.join(comp, po.component_id == comp._comp, "left")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.expr("percentile_disc(0.5) within group (order by lead)").alias("median_days"),
            F.expr("percentile_disc(0.9) within group (order by lead)").alias("p90_days"),
        )
        .select("supplier_id", "orders", F.col("median_days").cast("long"), F.col("p90_days").cast("long"))
    )


SUPPLIER_LEAD_TIME_PERCENTILES_SQL = """
select c.supplier_id, count(*) as orders,
       cast(quantile_disc(po.delivery_date - po.order_date, 0.5) as bigint) as median_days,
       cast(quantile_disc(po.delivery_date - po.order_date, 0.9) as bigint) as p90_days
from purchase_orders po left join components c on po.component_id = c.component_id
where po.delivery_date is not null and po.order_date is not null
group by 1
"""


def top_contractors(revenue_by_contractor: DataFrame, k: int = 1) -> DataFrame:
    """The k customers with the highest revenue (ties: smaller id) and their dense revenue rank.

    Nobody outside the top k has more revenue, so only these rows are ranked.
    """
    top = revenue_by_contractor.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("contractor_id").asc_nulls_last()
    ).limit(k)
    return top.withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).cast("long"))


def top_products(sales_summary: DataFrame, k: int = 1) -> DataFrame:
    """The k products with the most orders over all months of the sales summary mart."""
    per_product = sales_summary.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("product_code").alias("product_code"),
        F.sum("total_orders").cast("long").alias("total_orders"),
    )
    return per_product.orderBy(F.col("total_orders").desc_nulls_last(),
                               F.col("product_id").asc_nulls_last()).limit(k)


def top_suppliers(supplier_volumes: DataFrame, k: int = 1) -> DataFrame:
    """The k suppliers from whom the most component units were ordered, and their rank by number of orders.

    The rank is one more than the suppliers with more orders, which are counted for these k rows only.
    """
    top = supplier_volumes.orderBy(
        F.col("total_units_ordered").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()
    ).limit(k)
    counts = top.select(F.col("total_orders").alias("_own")).distinct()
    ahead = supplier_volumes.select(F.col("total_orders").alias("_other")).join(
        F.broadcast(counts), F.col("_other") > F.col("_own")).groupBy("_own").agg(F.count(F.lit(1)).alias("_ahead"))
    return top.join(F.broadcast(ahead), F.col("total_orders") == F.col("_own"), "left").select(
        *supplier_volumes.columns, (F.coalesce("_ahead", F.lit(0)) + 1).cast("long").alias("rank_by_order_volume"))


def top_research_spend(research_overview: DataFrame, k: int = 1) -> DataFrame:
    """The research project(s) with the highest amount spent (ties: smaller id)."""
    return research_overview.orderBy(F.col("spent").desc_nulls_last(),
                                     F.col("project_id").asc_nulls_last()).limit(k)


def _top_sql(mart_sql: str, order: str) -> str:
    return f"select * from ({mart_sql}) order by {order} limit 1"


def _top_sql_lazy():
    from hangar.operators.marts import MART_REVENUE_BY_CONTRACTOR_SQL, MART_SALES_SUMMARY_SQL, MART_SUPPLIER_SCORECARD_SQL

    return (
        _top_sql(MART_REVENUE_BY_CONTRACTOR_SQL, "total_revenue desc nulls last, contractor_id asc nulls last"),
        f"""select product_id, max(product_name) as product_name, max(product_code) as product_code,
                   cast(sum(total_orders) as bigint) as total_orders
            from ({MART_SALES_SUMMARY_SQL}) group by 1
            order by total_orders desc nulls last, product_id asc nulls last limit 1""",
        _top_sql(MART_SUPPLIER_SCORECARD_SQL, "total_units_ordered desc nulls last, supplier_id asc nulls last"),
    )


TOP_CONTRACTORS_SQL, TOP_PRODUCTS_SQL, TOP_SUPPLIERS_SQL = _top_sql_lazy()


def purchase_spend_by_category_month(purchase_orders: DataFrame, components: DataFrame) -> DataFrame:
    """Received purchase volume and spend per component category and order month.

    Orders ``delivered`` or ``partially_delivered``; spend is component price
    times quantity, exact.  The category is trimmed and lower-cased, so
    ``Sensors `` and ``sensors`` are one; unknown components form the NULL
    category.  Orders are reduced per component and month before the
    components table is joined.
    """
    from hangar.functions import trim_ws

    received = purchase_orders.filter(F.col("status").isin("delivered", "partially_delivered"))
    per_component = received.groupBy("component_id", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units"))
    comp = components.select(F.col("component_id").alias("_cid"), F.lower(trim_ws("category")).alias("category"),
                             "price")
    return (
        per_component.join(comp, per_component.component_id == comp._cid, "left")
        .groupBy("category", "order_month")
        .agg(
            F.sum("_n").cast("long").alias("orders"),
            F.sum("_units").cast("long").alias("units"),
            F.sum(F.col("price") * F.col("_units").cast("decimal(20,0)")).cast("decimal(38,2)").alias("spend"),
        )
    )


PURCHASE_SPEND_BY_CATEGORY_MONTH_SQL = """
select lower(trim(c.category, (' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(133) || chr(160)
       || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
       || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
       || chr(12288)))) as category,
       cast(date_trunc('month', po.order_date) as date) as order_month,
       count(*) as orders, cast(sum(po.quantity) as bigint) as units,
       cast(sum(c.price * po.quantity) as decimal(38,2)) as spend
from purchase_orders po left join components c on po.component_id = c.component_id
where po.status in ('delivered', 'partially_delivered')
group by 1, 2
"""


def customer_cohort_retention(sales_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many order again later.

    Orders with a customer and an order date, any status.  Each customer's
    months with orders are made distinct first (a heavy customer becomes at
    most one row per month); the first month comes from a window per customer.
    One row per cohort_month and months_since (0 for the first month):
    active_customers ordered in that month, cohort_size is the cohort's
    customer count, retention_pct = active_customers * 100 / cohort_size.
    """
    months = (sales_orders.filter(F.col("contractor_id").isNotNull() & F.col("order_date").isNotNull())
              .select("contractor_id", month_start("order_date").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("contractor_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention_pct", pct(F.col("active_customers"), F.col("cohort_size")))


CUSTOMER_COHORT_RETENTION_SQL = """
with m as (select distinct contractor_id, cast(date_trunc('month', order_date) as date) as month
           from sales_orders where contractor_id is not null and order_date is not null),
c as (select *, min(month) over (partition by contractor_id) as cohort_month from m),
a as (select cohort_month, cast(datediff('month', cohort_month, month) as integer) as months_since,
             count(*) as active_customers from c group by 1, 2)
select *, max(case when months_since = 0 then active_customers end) over (partition by cohort_month) as cohort_size,
       cast(round(cast(active_customers as decimal(20,0)) * 100
                  / cast(max(case when months_since = 0 then active_customers end) over (partition by cohort_month)
                         as decimal(20,0)), 2) as double) as retention_pct
from a
"""


def employee_order_load(sales_orders: DataFrame, purchase_orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders handled per responsible employee and month, sales and purchasing together.

    Each side is aggregated per (employee, month) before the two are combined,
    so a busy employee adds one row per task to the shuffle.  NULL responsible
    forms one group; the department comes from the employee table (NULL for
    unknown employees).  Columns: responsible, department_id, order_month,
    sales_orders, sales_value, purchase_orders.
    """
    sales = sales_orders.groupBy("responsible", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("sales_orders"), F.sum("total_price").alias("sales_value"),
        F.lit(0).cast("long").alias("purchase_orders"))
    buying = purchase_orders.groupBy("responsible", month_start("order_date").alias("order_month")).agg(
        F.lit(0).cast("long").alias("sales_orders"), F.lit(None).cast("decimal(28,2)").alias("sales_value"),
        F.count(F.lit(1)).alias("purchase_orders"))
    combined = sales.unionByName(buying).groupBy("responsible", "order_month").agg(
        F.sum("sales_orders").cast("long").alias("sales_orders"),
        F.coalesce(F.sum("sales_value"), F.lit(0)).cast("decimal(38,2)").alias("sales_value"),
        F.sum("purchase_orders").cast("long").alias("purchase_orders"))
    emp = employees.select(F.col("employee_id").alias("_eid"), "department_id")
    return combined.join(emp, combined.responsible == emp._eid, "left").select(
        "responsible", "department_id", "order_month", "sales_orders", "sales_value", "purchase_orders")


EMPLOYEE_ORDER_LOAD_SQL = """
with u as (
  select responsible, cast(date_trunc('month', order_date) as date) as order_month,
         1 as s, total_price as v, 0 as p from sales_orders
  union all
  select responsible, cast(date_trunc('month', order_date) as date), 0, null, 1 from purchase_orders),
g as (select responsible, order_month, cast(sum(s) as bigint) as sales_orders,
             cast(coalesce(sum(v), 0) as decimal(38,2)) as sales_value, cast(sum(p) as bigint) as purchase_orders
      from u group by 1, 2)
select g.responsible, e.department_id, g.order_month, g.sales_orders, g.sales_value, g.purchase_orders
from g left join employees e on g.responsible = e.employee_id
"""
