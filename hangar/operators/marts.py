"""Analytic marts: joins, aggregations and windows over the staging models.

Plan shape used throughout: facts are aggregated on their own key first, so
the partial (map-side) aggregation absorbs hot customers and popular products
before any shuffle; the dimension is then joined to the aggregated rows and,
where the mart groups by the dimension's key, the partial results are merged
again.  All merged measures are sums and counts, so the results are exact.
Windows run after aggregation, over one row per group; ranks over all
customers or suppliers, and the value rank within a product, are worked out
over sorted ranges (``hangar.functions.ranges``) instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import (
    days_between,
    exact_mean_double,
    exact_sum_double,
    month_start,
    norm_text,
    pct,
    sum_money,
)
from hangar.functions.ranges import global_rank, running_totals
from hangar.operators.staging import SQL_DISCOUNT_PCT, SQL_WHITESPACE, discount_pct

_UNBOUNDED_TO_CURRENT = (Window.unboundedPreceding, Window.currentRow)


def _count_if(cond):
    return F.count_if(cond).cast("long")


def _running_total(value: str, partition: str, order: str):
    w = (Window.partitionBy(partition).orderBy(F.col(order).asc_nulls_last())
         .rangeBetween(*_UNBOUNDED_TO_CURRENT))
    return F.sum(value).over(w).cast("decimal(38,2)")


def mart_sales_summary(sales_orders: DataFrame, products: DataFrame,
                       excluded_status: str = "cancelled") -> DataFrame:
    """Monthly orders, units and revenue per product with a running revenue total.

    Orders whose status is exactly ``excluded_status`` or NULL are left out.
    ``sales_orders`` and ``products`` are the staging models.
    """
    monthly = (
        sales_orders.filter(F.col("status") != excluded_status)
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").cast("long").alias("total_units"),
            sum_money("total_price").alias("total_revenue"),
            F.sum("total_price").alias("_price_sum"),
            F.count("total_price").alias("_price_n"),
        )
    )
    dim = products.select(F.col("product_id").alias("_pid"), "product_name", "product_code")
    joined = monthly.join(dim, monthly.product_id == dim._pid, "left")
    return joined.select(
        "product_id",
        "product_name",
        "product_code",
        "order_month",
        "total_orders",
        "total_units",
        "total_revenue",
        (F.col("_price_sum").cast("double") / F.col("_price_n")).alias("avg_order_value"),
        _running_total("total_revenue", "product_id", "order_month").alias("cumulative_revenue"),
    )


MART_SALES_SUMMARY_SQL = """
with m as (
  select o.product_id, p.name as product_name, p.product_code,
         cast(date_trunc('month', o.order_date) as date) as order_month,
         count(*) as total_orders, cast(sum(o.quantity) as bigint) as total_units,
         cast(sum(o.total_price) as decimal(38,2)) as total_revenue,
         cast(sum(o.total_price) as double) / count(o.total_price) as avg_order_value
  from sales_orders o left join products p on o.product_id = p.product_id
  where o.status <> 'cancelled'
  group by 1, 2, 3, 4)
select *, cast(sum(total_revenue) over (partition by product_id order by order_month asc nulls last
        range between unbounded preceding and current row) as decimal(38,2)) as cumulative_revenue
from m
"""


def revenue_by_contractor(sales_orders: DataFrame, contractors: DataFrame,
                          excluded_status: str = "terminated") -> DataFrame:
    """Orders, units and revenue per customer.

    Groups by the customer table's key: orders of unknown customers merge
    into one row whose customer columns are all NULL.
    """
    per_customer = (
        sales_orders.filter(F.col("status") != excluded_status)
        .groupBy("contractor_id")
        .agg(
            F.count("order_id").alias("_orders"),
            F.sum("quantity").alias("_units"),
            F.sum("total_price").alias("_revenue"),
            F.count("total_price").alias("_price_n"),
        )
    )
    dim = contractors.select(
        F.col("contractor_id").alias("_cid"),
        F.col("contractor_name"),
        "country",
        "client_type",
    )
    return (
        per_customer.join(dim, per_customer.contractor_id == dim._cid, "left")
        .groupBy(F.col("_cid").alias("contractor_id"), "contractor_name", "country", "client_type")
        .agg(
            F.sum("_orders").cast("long").alias("total_orders"),
            F.sum("_units").cast("long").alias("total_units"),
            F.sum("_revenue").cast("decimal(38,2)").alias("total_revenue"),
            (F.sum("_revenue").cast("double") / F.sum("_price_n")).alias("avg_order_value"),
        )
    )


def mart_revenue_by_contractor(sales_orders: DataFrame, contractors: DataFrame,
                               excluded_status: str = "terminated") -> DataFrame:
    """``revenue_by_contractor`` with a dense revenue rank."""
    return global_rank(revenue_by_contractor(sales_orders, contractors, excluded_status), "total_revenue", "revenue_rank", dense=True)


MART_REVENUE_BY_CONTRACTOR_SQL = f"""
with m as (
  select c.contractor_id, c.name as contractor_name,
         upper(trim(c.country, {SQL_WHITESPACE})) as country, c.client_type,
         count(o.order_id) as total_orders, cast(sum(o.quantity) as bigint) as total_units,
         cast(sum(o.total_price) as decimal(38,2)) as total_revenue,
         cast(sum(o.total_price) as double) / count(o.total_price) as avg_order_value
  from sales_orders o left join contractors c on o.contractor_id = c.contractor_id
  where o.status <> 'terminated'
  group by 1, 2, 3, 4)
select *, dense_rank() over (order by total_revenue desc nulls last) as revenue_rank from m
"""


def mart_order_status_overview(sales_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales order status funnel per product (the order's product id).

    Statuses are matched exactly; ``confirmed`` and ``in_production`` are
    kept as buckets even though current order statuses never use them.
    """
    status = F.col("status")
    per_product = sales_orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(status == "draft").alias("draft_orders"),
        _count_if(status == "confirmed").alias("confirmed_orders"),
        _count_if(status == "in_production").alias("in_production_orders"),
        _count_if(status == "fulfilled").alias("fulfilled_orders"),
        _count_if(status == "cancelled").alias("cancelled_orders"),
        F.coalesce(sum_money(F.when(status == "draft", F.col("total_price"))),
                   F.lit(0).cast("decimal(38,2)")).alias("draft_value"),
        F.coalesce(sum_money(F.when(status == "fulfilled", F.col("total_price"))),
                   F.lit(0).cast("decimal(38,2)")).alias("fulfilled_value"),
    )
    dim = products.select(F.col("product_id").alias("_pid"), "product_name")
    return per_product.join(dim, per_product.product_id == dim._pid, "left").select(
        "product_id",
        "product_name",
        "total_orders",
        "draft_orders",
        "confirmed_orders",
        "in_production_orders",
        "fulfilled_orders",
        "cancelled_orders",
        "draft_value",
        "fulfilled_value",
        pct(F.col("fulfilled_orders"), F.col("total_orders")).alias("fulfillment_rate_pct"),
    )


# The status funnel is also known as the pipeline overview.
mart_pipeline_overview = mart_order_status_overview

MART_ORDER_STATUS_OVERVIEW_SQL = """
select o.product_id, p.name as product_name, count(*) as total_orders,
       count(*) filter (where o.status = 'draft') as draft_orders,
       count(*) filter (where o.status = 'confirmed') as confirmed_orders,
       count(*) filter (where o.status = 'in_production') as in_production_orders,
       count(*) filter (where o.status = 'fulfilled') as fulfilled_orders,
       count(*) filter (where o.status = 'cancelled') as cancelled_orders,
       cast(coalesce(sum(case when o.status = 'draft' then o.total_price end), 0) as decimal(38,2)) as draft_value,
       cast(coalesce(sum(case when o.status = 'fulfilled' then o.total_price end), 0) as decimal(38,2)) as fulfilled_value,
       cast(round(cast(count(*) filter (where o.status = 'fulfilled') as decimal(20,0)) * 100
                  / cast(count(*) as decimal(20,0)), 2) as double) as fulfillment_rate_pct
from sales_orders o left join products p on o.product_id = p.product_id
group by 1, 2
"""


def mart_negotiation_analytics(negotiations: DataFrame) -> DataFrame:
    """Win rate, discount and contract value per customer name and product code.

    Takes the staging negotiations (with ``discount_pct``) or raw documents.
    Every row counts, repeated documents included.
    """
    docs = negotiations
    if "discount_pct" not in docs.columns:
        docs = docs.withColumn("discount_pct", discount_pct(F.col("final_unit_price"), F.col("initial_list_price")))
    grouped = docs.groupBy("contractor", "product_code").agg(
        F.count(F.lit(1)).alias("total_negotiations"),
        _count_if(F.col("final_outcome") == "contract_signed").alias("won_deals"),
        exact_mean_double("discount_pct").alias("avg_discount_pct"),
        exact_sum_double("final_total_value").alias("total_contract_value"),
        (F.sum("num_rounds").cast("double") / F.count("num_rounds")).alias("avg_negotiation_rounds"),
    )
    by_value = [F.col("total_contract_value").desc_nulls_last(), F.col("contractor").asc_nulls_last()]
    numbered = running_totals(grouped, ["product_code"], by_value, {"contractor_rank_by_value": F.lit(1)})
    return numbered.select(
        "contractor",
        "product_code",
        "total_negotiations",
        "won_deals",
        pct(F.col("won_deals"), F.col("total_negotiations")).alias("win_rate_pct"),
        "avg_discount_pct",
        "total_contract_value",
        "avg_negotiation_rounds",
        "contractor_rank_by_value",
    )


MART_NEGOTIATION_ANALYTICS_SQL = f"""
with d as (select *, {SQL_DISCOUNT_PCT} as discount_pct from negotiations),
g as (
  select contractor, product_code, count(*) as total_negotiations,
         count(*) filter (where final_outcome = 'contract_signed') as won_deals,
         cast(round(cast(count(*) filter (where final_outcome = 'contract_signed') as decimal(20,0)) * 100
                    / cast(count(*) as decimal(20,0)), 2) as double) as win_rate_pct,
         avg(discount_pct) as avg_discount_pct,
         sum(final_total_value) as total_contract_value,
         avg(num_rounds) as avg_negotiation_rounds
  from d group by 1, 2)
select *, row_number() over (partition by product_code
          order by total_contract_value desc nulls last, contractor asc nulls last) as contractor_rank_by_value
from g
"""


def supplier_volumes(purchase_orders: DataFrame, components: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchase volume, lead time and delivery rate per supplier.

    Orders are aggregated per component first, then mapped to suppliers through
    the components table; unknown components or suppliers merge into one NULL row.
    """
    lead = days_between("delivery_date", "order_date")
    per_component = purchase_orders.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("order_id").alias("_orders"),
        F.sum("quantity").alias("_units"),
        F.sum(lead).alias("_lead_sum"),
        F.count(lead).alias("_lead_n"),
        _count_if(F.col("status") == "delivered").alias("_delivered"),
    )
    comp = components.select(F.col("component_id").alias("_comp"), F.col("supplier_id").alias("_csup"))
    sup = suppliers.select(
        F.col("supplier_id").alias("_sid"),
        F.col("supplier_name"),
        F.col("country").alias("_country"),
    )
    merged = (
        per_component.join(comp, per_component.component_id == comp._comp, "left")
        .join(sup, F.col("_csup") == F.col("_sid"), "left")
        .groupBy(F.col("_sid").alias("supplier_id"), "supplier_name", F.col("_country").alias("country"))
        .agg(
            F.sum("_orders").cast("long").alias("total_orders"),
            F.sum("_units").cast("long").alias("total_units_ordered"),
            (F.sum("_lead_sum").cast("double") / F.sum("_lead_n")).alias("avg_lead_time_days"),
            F.sum("_delivered").cast("long").alias("delivered_count"),
            F.sum("_rows").alias("_rows"),
        )
    )
    return merged.select(
        "supplier_id",
        "supplier_name",
        "country",
        "total_orders",
        "total_units_ordered",
        "avg_lead_time_days",
        "delivered_count",
        pct(F.col("delivered_count"), F.col("_rows")).alias("delivery_rate_pct"),
    )


def mart_supplier_scorecard(purchase_orders: DataFrame, components: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``supplier_volumes`` with the rank by number of orders."""
    return global_rank(supplier_volumes(purchase_orders, components, suppliers), "total_orders", "rank_by_order_volume")


MART_SUPPLIER_SCORECARD_SQL = f"""
with m as (
  select s.supplier_id, s.name as supplier_name, upper(trim(s.country, {SQL_WHITESPACE})) as country,
         count(po.order_id) as total_orders, cast(sum(po.quantity) as bigint) as total_units_ordered,
         avg(po.delivery_date - po.order_date) as avg_lead_time_days,
         count(*) filter (where po.status = 'delivered') as delivered_count,
         cast(round(cast(count(*) filter (where po.status = 'delivered') as decimal(20,0)) * 100
                    / cast(count(*) as decimal(20,0)), 2) as double) as delivery_rate_pct
  from purchase_orders po
  left join components c on po.component_id = c.component_id
  left join suppliers s on c.supplier_id = s.supplier_id
  group by 1, 2, 3)
select *, rank() over (order by total_orders desc nulls last) as rank_by_order_volume from m
"""


def mart_payment_analytics(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Monthly cash received per invoice source type and payment method.

    ``cumulative_amount`` is the running total per source type through the
    month, the same for every method of that month (a RANGE frame).
    """
    inv = invoices.select(F.col("invoice_id").alias("_iid"), "source_type")
    grouped = (
        payments.join(inv, payments.invoice_id == inv._iid, "left")
        .groupBy("source_type", month_start("payment_date").alias("payment_month"),
                 F.col("method").alias("payment_method"))
        .agg(
            F.count(F.lit(1)).alias("total_payments"),
            sum_money("amount").alias("total_amount"),
            (F.sum("amount").cast("double") / F.count("amount")).alias("avg_payment_amount"),
        )
    )
    return grouped.withColumn(
        "cumulative_amount", _running_total("total_amount", "source_type", "payment_month")
    )


MART_PAYMENT_ANALYTICS_SQL = """
with m as (
  select i.source_type, cast(date_trunc('month', p.payment_date) as date) as payment_month,
         p.method as payment_method, count(*) as total_payments,
         cast(sum(p.amount) as decimal(38,2)) as total_amount,
         cast(sum(p.amount) as double) / count(p.amount) as avg_payment_amount
  from payments p left join invoices i on p.invoice_id = i.invoice_id
  group by 1, 2, 3)
select *, cast(sum(total_amount) over (partition by source_type order by payment_month asc nulls last
        range between unbounded preceding and current row) as decimal(38,2)) as cumulative_amount
from m
"""


def mart_employee_attendance(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly attendance per department with the previous month's rate.

    ``attendance`` is the staging attendance (with ``attendance_date``).  Rows
    are first reduced to one per employee and month, which also yields the
    distinct-employee count without a distinct aggregate.
    """
    status = F.col("status")
    per_employee = attendance.groupBy(
        "employee_id", month_start("attendance_date").alias("attendance_month")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        _count_if(status == "present").alias("_present"),
        _count_if(status == "sick_leave").alias("_sick"),
        F.sum(F.col("hours_worked").cast("decimal(38,10)")).alias("_hours"),
        F.count("hours_worked").alias("_hours_n"),
    )
    emp = employees.select(F.col("employee_id").alias("_eid"), "department_id")
    grouped = (
        per_employee.join(emp, per_employee.employee_id == emp._eid, "left")
        .groupBy("department_id", "attendance_month")
        .agg(
            F.count("employee_id").alias("active_employees"),
            F.sum("_present").cast("long").alias("present_days"),
            F.sum("_sick").cast("long").alias("sick_days"),
            F.sum("_rows").alias("_rows"),
            (F.sum("_hours").cast("double") / F.sum("_hours_n")).alias("avg_hours_worked"),
        )
        .withColumn("attendance_rate_pct", pct(F.col("present_days"), F.col("_rows")))
    )
    w = Window.partitionBy("department_id").orderBy(F.col("attendance_month").asc_nulls_last())
    return grouped.select(
        "department_id",
        "attendance_month",
        "active_employees",
        "present_days",
        "sick_days",
        "attendance_rate_pct",
        "avg_hours_worked",
        F.lag("attendance_rate_pct").over(w).alias("prev_month_attendance_rate"),
    )


MART_EMPLOYEE_ATTENDANCE_SQL = """
with m as (
  select e.department_id, cast(date_trunc('month', try_cast(a.date as date)) as date) as attendance_month,
         count(distinct a.employee_id) as active_employees,
         count(*) filter (where a.status = 'present') as present_days,
         count(*) filter (where a.status = 'sick_leave') as sick_days,
         cast(round(cast(count(*) filter (where a.status = 'present') as decimal(20,0)) * 100
                    / cast(count(*) as decimal(20,0)), 2) as double) as attendance_rate_pct,
         avg(a.hours_worked) as avg_hours_worked
  from employee_attendance a left join employees e on a.employee_id = e.employee_id
  group by 1, 2)
select *, lag(attendance_rate_pct) over (partition by department_id order by attendance_month asc nulls last)
          as prev_month_attendance_rate
from m
"""


def mart_production_performance(production_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Output and cycle time per line, product and status, with a 3-row rolling mean.

    The rolling mean orders by product then status within a line, so it is
    deterministic; NULL averages are skipped by the mean.
    """
    grouped = production_orders.groupBy("production_line_id", "product_id", "status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        (F.sum("production_days").cast("double") / F.count("production_days")).alias("avg_production_days"),
    )
    dim = products.select(F.col("product_id").alias("_pid"), "product_name")
    w = (Window.partitionBy("production_line_id")
         .orderBy(F.col("product_id").asc_nulls_last(), F.col("status").asc_nulls_last())
         .rowsBetween(-2, Window.currentRow))
    return grouped.join(dim, grouped.product_id == dim._pid, "left").select(
        "production_line_id",
        "product_id",
        "product_name",
        "status",
        "total_orders",
        "total_units",
        "avg_production_days",
        F.avg("avg_production_days").over(w).alias("rolling_avg_production_days"),
    )


def mart_production_stages_analysis(production_stages: DataFrame, production_orders: DataFrame,
                                    production_lines: DataFrame) -> DataFrame:
    """Stage duration and completion rate per production line and stage name.

    Stages reach their line through their production order; the rolling
    mean runs over stage names in alphabetical order within a line.
    """
    orders = production_orders.select(F.col("prod_order_id").alias("_oid"),
                                      F.col("production_line_id").alias("_line"))
    per_order_line = (
        production_stages.join(orders, production_stages.prod_order_id == orders._oid, "left")
        .groupBy("_line", "stage_name")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.col("duration_hours").cast("decimal(38,10)")).alias("_dur"),
            F.count("duration_hours").alias("_dur_n"),
            _count_if(F.col("status") == "completed").alias("_done"),
        )
    )
    lines = production_lines.select("production_line_id", "line_name", "facility")
    grouped = (
        per_order_line.join(lines, per_order_line._line == lines.production_line_id, "left")
        .groupBy("production_line_id", "line_name", "facility", "stage_name")
        .agg(
            F.sum("_rows").alias("total_stages"),
            (F.sum("_dur").cast("double") / F.sum("_dur_n")).alias("avg_duration_hours"),
            F.sum("_done").cast("long").alias("completed_count"),
        )
    )
    w = (Window.partitionBy("production_line_id").orderBy(F.col("stage_name").asc_nulls_last())
         .rowsBetween(-2, Window.currentRow))
    return grouped.select(
        "production_line_id",
        "line_name",
        "facility",
        "stage_name",
        F.col("total_stages").cast("long").alias("total_stages"),
        "avg_duration_hours",
        "completed_count",
        pct(F.col("completed_count"), F.col("total_stages")).alias("completion_rate_pct"),
        F.avg("avg_duration_hours").over(w).alias("rolling_avg_duration"),
    )


def mart_budget_utilization(budgets: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per budget with a health status from its utilization percentage.

    ``critical`` above 90 %, ``warning`` above 75 %, else ``healthy``.  A zero
    budget with spending has no percentage and is ``critical``.
    """
    dim = departments.select(F.col("department_id").alias("_did"), "department_name")
    util = F.col("utilization_pct")
    status = (
        F.when(util > 90, "critical")
        .when(util > 75, "warning")
        .when(util.isNull() & (F.col("budget_amount") == 0) & (F.col("budget_spent") > 0), "critical")
        .otherwise("healthy")
    )
    return budgets.join(dim, budgets.department_id == dim._did, "left").select(
        "budget_id",
        "department_id",
        "department_name",
        "fiscal_year",
        "budget_amount",
        "budget_spent",
        "budget_remaining",
        "utilization_pct",
        status.alias("budget_status"),
    )


def mart_research_overview(research_projects: DataFrame, milestones: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Research project progress: budget use, milestone counts and overdue days.

    Milestones are aggregated per project before they meet the projects, so
    the one-to-many join never multiplies rows.
    """
    per_project = milestones.groupBy("project_id").agg(
        F.count("milestone_id").alias("total_milestones"),
        _count_if(F.col("status") == "completed").alias("completed_milestones"),
        F.sum("days_overdue").alias("_over_sum"),
        F.count("days_overdue").alias("_over_n"),
    ).withColumnRenamed("project_id", "_prj")
    dim = products.select(F.col("product_id").alias("_pid"), "product_name")
    joined = (
        research_projects.join(per_project, research_projects.project_id == per_project._prj, "left")
        .join(dim, research_projects.product_id == dim._pid, "left")
    )
    total = F.coalesce(F.col("total_milestones"), F.lit(0)).cast("long")
    done = F.coalesce(F.col("completed_milestones"), F.lit(0)).cast("long")
    return joined.select(
        "project_id",
        "project_name",
        "product_name",
        F.col("status").alias("project_status"),
        "budget",
        "spent",
        "budget_utilization_pct",
        "start_date",
        "expected_end_date",
        total.alias("total_milestones"),
        done.alias("completed_milestones"),
        pct(done, total).alias("milestone_completion_pct"),
        (F.col("_over_sum").cast("double") / F.col("_over_n")).alias("avg_days_overdue"),
    )


def monthly_revenue_by_country(sales_orders: DataFrame, contractors: DataFrame,
                               excluded_status: str = "terminated") -> DataFrame:
    """Monthly orders and revenue per customer country (trimmed, upper-cased).

    Orders are reduced per customer and month before the customer table is
    joined; unknown customers and NULL countries form the NULL country.
    """
    per_customer = (
        sales_orders.filter(F.col("status") != excluded_status)
        .groupBy("contractor_id", month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_rev"))
    )
    dim = contractors.select(F.col("contractor_id").alias("_cid"), norm_text("country").alias("country"))
    return (
        per_customer.join(dim, per_customer.contractor_id == dim._cid, "left")
        .groupBy("country", "order_month")
        .agg(F.sum("_n").cast("long").alias("total_orders"),
             F.sum("_rev").cast("decimal(38,2)").alias("total_revenue"))
    )


SALES_BY_COUNTRY_MONTH_SQL = f"""
select upper(trim(c.country, {SQL_WHITESPACE})) as country,
       cast(date_trunc('month', o.order_date) as date) as order_month,
       count(*) as total_orders, cast(sum(o.total_price) as decimal(38,2)) as total_revenue
from sales_orders o left join contractors c on o.contractor_id = c.contractor_id
where o.status <> 'terminated'
group by 1, 2
"""
