"""Deterministic table derivations: invoice ledger, payments, department heads,
work calendars, enriched orders and workforce counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _date(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def enrich_sales_orders(sales_orders: DataFrame, contractors: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with the customer's name and the product's code; orders lacking either are dropped."""
    c = contractors.select(F.col("contractor_id").alias("_cid"), F.col("name").alias("contractor_name"))
    p = products.select(F.col("product_id").alias("_pid"), "product_code")
    return (
        sales_orders.join(c, sales_orders.contractor_id == c._cid, "inner")
        .join(p, sales_orders.product_id == p._pid, "inner")
        .select("order_id", "contractor_name", "product_code", "quantity", "total_price", "currency",
                "order_date", "status")
    )


ENRICH_SALES_ORDERS_SQL = """
select o.order_id, c.name as contractor_name, p.product_code, o.quantity, o.total_price, o.currency,
       o.order_date, o.status
from sales_orders o join contractors c on o.contractor_id = c.contractor_id
join products p on o.product_id = p.product_id
"""


def derive_invoices(sales_orders: DataFrame, purchase_orders: DataFrame, components: DataFrame,
                    issue_date: str | dt.date = "2026-07-01", terms_days: int = 30) -> DataFrame:
    """The invoice ledger owed from sales orders and received purchase orders.

    Sales orders other than exactly ``draft`` or ``terminated`` bill their total
    price to the customer; purchase orders ``delivered`` or
    ``partially_delivered`` owe component price times quantity, in USD, to the
    component's supplier.  Due date is the issue date plus ``terms_days``.
    """
    issue = _date(issue_date)
    due = F.date_add(issue, terms_days)
    billable = ~F.coalesce(F.col("status").isin("draft", "terminated"), F.lit(False))
    sales = sales_orders.filter(billable).select(
        F.lit("sales_order").alias("source_type"),
        F.col("order_id").alias("source_id"),
        F.col("contractor_id").alias("client_id"),
        F.lit(None).cast("long").alias("supplier_id"),
        F.col("total_price").cast("decimal(38,2)").alias("amount"),
        "currency",
        issue.alias("issue_date"),
        due.alias("due_date"),
    )
    comp = components.select(F.col("component_id").alias("_comp"), "supplier_id", "price")
    received = purchase_orders.filter(F.col("status").isin("delivered", "partially_delivered"))
    purchases = received.join(comp, received.component_id == comp._comp, "left").select(
        F.lit("purchase_order").alias("source_type"),
        F.col("order_id").alias("source_id"),
        F.lit(None).cast("long").alias("client_id"),
        "supplier_id",
        (F.col("price") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,2)").alias("amount"),
        F.lit("USD").alias("currency"),
        issue.alias("issue_date"),
        due.alias("due_date"),
    )
    return sales.unionByName(purchases)


DERIVE_INVOICES_SQL = """
select 'sales_order' as source_type, order_id as source_id, contractor_id as client_id,
       cast(null as bigint) as supplier_id, cast(total_price as decimal(38,2)) as amount, currency,
       date '2026-07-01' as issue_date, date '2026-07-31' as due_date
from sales_orders where status is null or status not in ('draft', 'terminated')
union all
select 'purchase_order', po.order_id, cast(null as bigint), c.supplier_id,
       cast(c.price * po.quantity as decimal(38,2)), 'USD', date '2026-07-01', date '2026-07-31'
from purchase_orders po left join components c on po.component_id = c.component_id
where po.status in ('delivered', 'partially_delivered')
"""


def derive_payments(invoices: DataFrame, payment_date: str | dt.date = "2026-07-15",
                    method: str = "bank_transfer") -> DataFrame:
    """One full-amount payment for every invoice whose status is exactly ``paid``."""
    return invoices.filter(F.col("status") == "paid").select(
        "invoice_id",
        "amount",
        _date(payment_date).alias("payment_date"),
        F.lit(method).alias("method"),
    )


DERIVE_PAYMENTS_SQL = """
select invoice_id, amount, date '2026-07-15' as payment_date, 'bank_transfer' as method
from invoices where status = 'paid'
"""


def assign_department_heads(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Each department's head becomes its lowest employee id (NULL without employees)."""
    heads = (
        employees.filter(F.col("department_id").isNotNull())
        .groupBy(F.col("department_id").alias("_did"))
        .agg(F.min("employee_id").alias("_head"))
    )
    return departments.join(heads, departments.department_id == heads._did, "left").select(
        "department_id", "name", F.col("_head").alias("head")
    )


ASSIGN_DEPARTMENT_HEADS_SQL = """
select d.department_id, d.name, h.head
from departments d left join (select department_id, min(employee_id) as head from employees
                              where department_id is not null group by 1) h
  on d.department_id = h.department_id
"""


def workday_calendar(employees: DataFrame, start: str | dt.date = "2025-01-01",
                     end: str | dt.date = "2026-04-13", leaving_column: str | None = None) -> DataFrame:
    """One row per employee and Monday-to-Friday date from max(start, hire date) to
    min(end, leaving date), all bounds inclusive.

    ``leaving_column`` names an optional leaving-date column (NULL: still
    employed).  Each employee's dates are generated in place with
    ``sequence``, so the work is spread with the employee rows and needs
    neither a join nor a shuffle.
    """
    s, e = _date(start), _date(end)
    first = F.greatest(s, F.col("hire_date"))
    last = F.least(e, F.coalesce(F.col(leaving_column), e)) if leaving_column else e
    days = employees.filter(F.col("hire_date").isNotNull() & (first <= last)).select(
        "employee_id", F.explode(F.sequence(first, last)).alias("work_date")
    )
    return days.filter(F.dayofweek("work_date").between(2, 6))


WORKDAY_CALENDAR_SQL = """
select e.employee_id, cast(d.d as date) as work_date
from employees e, unnest(generate_series(greatest(date '2025-01-01', e.hire_date), date '2026-04-13',
                                         interval 1 day)) as d(d)
where e.hire_date is not null and isodow(d.d) <= 5
"""


def workforce_summary(employees: DataFrame, since: str | dt.date = "2025-01-01") -> DataFrame:
    """Active and inactive employees, and those hired strictly after ``since``."""
    return employees.agg(
        F.count_if(F.col("is_active") == 1).cast("long").alias("active"),
        F.count_if(F.col("is_active") == 0).cast("long").alias("inactive"),
        F.count_if(F.col("hire_date") > _date(since)).cast("long").alias("hired_after"),
    )


WORKFORCE_SUMMARY_SQL = """
select count(*) filter (where is_active = 1) as active, count(*) filter (where is_active = 0) as inactive,
       count(*) filter (where hire_date > date '2025-01-01') as hired_after
from employees
"""
