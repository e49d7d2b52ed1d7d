"""Receivables, payables and payment reconciliation over invoices and payments.

Payments are reduced to one row per invoice before they meet the invoices,
so every join here is between tables keyed once on ``invoice_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.functions import days_between
from hangar.functions.ranges import running_totals


def _paid_per_invoice(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.col("invoice_id").alias("_iid")).agg(F.sum("amount").alias("_paid"))


def _open_balance(invoices: DataFrame, payments: DataFrame, source_type: str, party: str, balance: str) -> DataFrame:
    status = F.col("status")
    chosen = invoices.filter((F.col("source_type") == source_type)
                             & (status.isNull() | (status != "cancelled")))
    paid = _paid_per_invoice(payments)
    zero = F.lit(0).cast("decimal(38,2)")
    out = (
        chosen.join(paid, chosen.invoice_id == paid._iid, "left")
        .groupBy(party)
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("amount").cast("decimal(38,2)").alias("invoiced"),
            F.coalesce(F.sum("_paid").cast("decimal(38,2)"), zero).alias("paid"),
        )
    )
    return out.withColumn(balance, (F.col("invoiced") - F.col("paid")).cast("decimal(38,2)"))


def receivables_by_contractor(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: sales invoiced (not cancelled), paid against them, and outstanding."""
    return _open_balance(invoices, payments, "sales_order", "client_id", "outstanding")


def payables_by_supplier(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per supplier: purchases invoiced (not cancelled), paid against them, and still owed."""
    return _open_balance(invoices, payments, "purchase_order", "supplier_id", "owed")


def _balance_sql(source_type: str, party: str, balance: str) -> str:
    return f"""
with i as (select * from invoices where source_type = '{source_type}'
           and (status is null or status <> 'cancelled')),
p as (select invoice_id, sum(amount) as paid from payments group by 1)
select i.{party}, count(*) as invoices, cast(sum(i.amount) as decimal(38,2)) as invoiced,
       cast(coalesce(sum(p.paid), 0) as decimal(38,2)) as paid,
       cast(sum(i.amount) - coalesce(sum(p.paid), 0) as decimal(38,2)) as {balance}
from i left join p on i.invoice_id = p.invoice_id
group by 1
"""


RECEIVABLES_BY_CONTRACTOR_SQL = _balance_sql("sales_order", "client_id", "outstanding")
PAYABLES_BY_SUPPLIER_SQL = _balance_sql("purchase_order", "supplier_id", "owed")


def customer_account_statement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every sales invoice (not cancelled) and every payment to it in date order, with the balance owed after each.

    Payments count against the customer of their invoice, with their sign reversed. On one date invoices
    come first; entries without a date come last. A NULL customer is one account, and NULL amounts
    leave the balance as it is.
    """
    status = F.col("status")
    sales = invoices.filter((F.col("source_type") == "sales_order") & (status.isNull() | (status != "cancelled")))
    billed = sales.select("client_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
                          F.col("issue_date").alias("entry_date"), "amount")
    owners = sales.select("client_id", F.col("invoice_id").alias("_iid"))
    received = payments.join(owners, payments.invoice_id == owners._iid).select(
        "client_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
        F.col("payment_date").alias("entry_date"), (-F.col("amount")).cast("decimal(18,2)").alias("amount"))
    by_date = [F.col("entry_date").asc_nulls_last(), F.col("entry_type"), F.col("entry_id")]
    return running_totals(billed.unionByName(received), ["client_id"], by_date, {"balance": F.col("amount")}).withColumn(
        "balance", F.col("balance").cast("decimal(38,2)"))


CUSTOMER_ACCOUNT_STATEMENT_SQL = """
with i as (select * from invoices where source_type = 'sales_order' and (status is null or status <> 'cancelled')),
e as (select client_id, 'invoice' as entry_type, invoice_id as entry_id, issue_date as entry_date, amount from i
      union all
      select i.client_id, 'payment', p.payment_id, p.payment_date, cast(-p.amount as decimal(18,2))
      from payments p join i on p.invoice_id = i.invoice_id)
select *, cast(coalesce(sum(amount) over (partition by client_id order by entry_date asc nulls last, entry_type, entry_id
          rows between unbounded preceding and current row), 0) as decimal(38,2)) as balance
from e
"""


def purchase_invoice_match(purchase_orders: DataFrame, components: DataFrame, invoices: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Compare what was ordered, received and billed per purchase order, and name what doesn't agree.

    Covers orders that were received (also in part) or that a purchase invoice (not cancelled) names.
    ``match_result`` is the first that holds: ``unknown_order``, ``not_received``, ``not_invoiced``,
    ``matched`` (billed exactly price times quantity), ``amount_differs``. Payments are reduced to
    invoices and those to orders first, so that the sides meet with one row per order.
    """
    status, zero = F.col("status"), F.lit(0).cast("decimal(38,2)")
    purchases = invoices.filter((F.col("source_type") == "purchase_order") & F.col("source_id").isNotNull()
                                & (status.isNull() | (status != "cancelled")))
    paid = _paid_per_invoice(payments)
    billed = purchases.join(paid, purchases.invoice_id == paid._iid, "left").groupBy(F.col("source_id").alias("_billed")).agg(
        F.coalesce(F.sum("amount").cast("decimal(38,2)"), zero).alias("invoiced"),
        F.coalesce(F.sum("_paid").cast("decimal(38,2)"), zero).alias("paid"))
    price = components.select(F.col("component_id").alias("_comp"), "price")
    ordered = purchase_orders.join(price, purchase_orders.component_id == price._comp, "left").select(
        F.col("order_id").alias("_ordered"), F.coalesce(status.isin("delivered", "partially_delivered"), F.lit(False)).alias("_received"),
        (F.col("price") * F.col("quantity").cast("decimal(18,0)")).cast("decimal(38,2)").alias("order_value"))
    both = ordered.join(billed, F.col("_ordered") == F.col("_billed"), "full").filter(F.col("_received") | F.col("_billed").isNotNull())
    result = (
        F.when(F.col("_ordered").isNull(), "unknown_order")
        .when(~F.col("_received"), "not_received")
        .when(F.col("_billed").isNull(), "not_invoiced")
        .when(F.col("invoiced") == F.col("order_value"), "matched")
        .otherwise("amount_differs")
    )
    return both.select(F.coalesce("_ordered", "_billed").alias("order_id"), "order_value", F.coalesce("invoiced", zero).alias("invoiced"),
                       F.coalesce("paid", zero).alias("paid"), result.alias("match_result"))


PURCHASE_INVOICE_MATCH_SQL = """
with i as (select * from invoices where source_type = 'purchase_order' and source_id is not null
           and (status is null or status <> 'cancelled')),
p as (select invoice_id, sum(amount) as paid from payments group by 1),
b as (select i.source_id, coalesce(sum(i.amount), 0) as invoiced, coalesce(sum(p.paid), 0) as paid
      from i left join p on i.invoice_id = p.invoice_id group by 1),
o as (select po.order_id, coalesce(po.status in ('delivered', 'partially_delivered'), false) as received,
             c.price * po.quantity as order_value
      from purchase_orders po left join components c on po.component_id = c.component_id)
select coalesce(o.order_id, b.source_id) as order_id, cast(o.order_value as decimal(38,2)) as order_value,
       cast(coalesce(b.invoiced, 0) as decimal(38,2)) as invoiced, cast(coalesce(b.paid, 0) as decimal(38,2)) as paid,
       case when o.order_id is null then 'unknown_order' when not o.received then 'not_received'
            when b.source_id is null then 'not_invoiced' when b.invoiced = o.order_value then 'matched'
            else 'amount_differs' end as match_result
from o full join b on o.order_id = b.source_id
where o.received or b.source_id is not null
"""


def duplicate_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices paid more than once, with the amounts paid against the invoice amount."""
    repeated = (
        payments.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount").cast("decimal(38,2)").alias("total_paid"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
        )
        .filter(F.col("payment_count") > 1)
    )
    inv = invoices.select(F.col("invoice_id").alias("_iid"), F.col("amount").alias("invoice_amount"))
    return repeated.join(inv, repeated.invoice_id == inv._iid, "left").select(
        "invoice_id", "payment_count", "total_paid", "first_payment_date", "last_payment_date",
        "invoice_amount",
        (F.col("total_paid") - F.col("invoice_amount")).cast("decimal(38,2)").alias("excess"),
    )


DUPLICATE_PAYMENTS_SQL = """
with p as (select invoice_id, count(*) as payment_count, cast(sum(amount) as decimal(38,2)) as total_paid,
                  min(payment_date) as first_payment_date, max(payment_date) as last_payment_date
           from payments where invoice_id is not null group by 1 having count(*) > 1)
select p.*, i.amount as invoice_amount, cast(p.total_paid - i.amount as decimal(38,2)) as excess
from p left join invoices i on p.invoice_id = i.invoice_id
"""


def unbilled_sales_orders(sales_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fulfilled sales orders that no sales invoice refers to."""
    billed = invoices.filter(F.col("source_type") == "sales_order").select(F.col("source_id").alias("_sid"))
    fulfilled = sales_orders.filter(F.col("status") == "fulfilled")
    return fulfilled.join(billed, fulfilled.order_id == billed._sid, "left_anti").select(
        "order_id", "contractor_id", "total_price", "currency", "order_date"
    )


UNBILLED_SALES_ORDERS_SQL = """
select order_id, contractor_id, total_price, currency, order_date from sales_orders o
where status = 'fulfilled' and not exists
  (select 1 from invoices i where i.source_type = 'sales_order' and i.source_id = o.order_id)
"""


def order_to_cash_days(invoices: DataFrame, sales_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Days from sales order to first payment, per paid sales invoice."""
    first = payments.groupBy(F.col("invoice_id").alias("_iid")).agg(
        F.min("payment_date").alias("first_payment_date"))
    sales_inv = invoices.filter(F.col("source_type") == "sales_order").select("invoice_id", "source_id")
    orders = sales_orders.select(F.col("order_id").alias("_oid"), "order_date")
    return (
        sales_inv.join(orders, sales_inv.source_id == orders._oid, "inner")
        .join(first, F.col("invoice_id") == first._iid, "inner")
        .select(
            "invoice_id",
            F.col("source_id").alias("order_id"),
            "order_date",
            "first_payment_date",
            days_between("first_payment_date", "order_date").alias("days"),
        )
    )


ORDER_TO_CASH_DAYS_SQL = """
with f as (select invoice_id, min(payment_date) as first_payment_date from payments group by 1)
select i.invoice_id, i.source_id as order_id, o.order_date, f.first_payment_date,
       cast(f.first_payment_date - o.order_date as bigint) as days
from invoices i join sales_orders o on i.source_id = o.order_id join f on f.invoice_id = i.invoice_id
where i.source_type = 'sales_order'
"""


def invoice_aging(invoices: DataFrame, as_of: str | dt.date = "2026-06-30") -> DataFrame:
    """Open invoices (issued or overdue) per currency and days-past-due bucket."""
    as_of_date = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    days = F.datediff(as_of_date, F.col("due_date"))
    bucket = (
        F.when(F.col("due_date").isNull(), "unknown")
        .when(days <= 0, "not_due")
        .when(days <= 30, "1_30")
        .when(days <= 60, "31_60")
        .when(days <= 90, "61_90")
        .otherwise("over_90")
    )
    return (
        invoices.filter(F.col("status").isin("issued", "overdue"))
        .groupBy("currency", bucket.alias("aging_bucket"))
        .agg(F.count(F.lit(1)).alias("open_invoices"),
             F.sum("amount").cast("decimal(38,2)").alias("open_amount"))
    )


INVOICE_AGING_SQL = """
select currency,
       case when due_date is null then 'unknown'
            when date '2026-06-30' - due_date <= 0 then 'not_due'
            when date '2026-06-30' - due_date <= 30 then '1_30'
            when date '2026-06-30' - due_date <= 60 then '31_60'
            when date '2026-06-30' - due_date <= 90 then '61_90'
            else 'over_90' end as aging_bucket,
       count(*) as open_invoices, cast(sum(amount) as decimal(38,2)) as open_amount
from invoices where status in ('issued', 'overdue')
group by 1, 2
"""


def days_sales_outstanding(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: how long paid sales invoices took to be paid.

    Sales invoices with at least one payment; days = first payment date minus
    issue date.  Per client_id (NULL one group): invoices, avg_days_to_pay
    (exact mean), max_days_to_pay, and paid_late (first payment after the
    due date).
    """
    first = payments.groupBy(F.col("invoice_id").alias("_iid")).agg(F.min("payment_date").alias("_first"))
    sales_inv = invoices.filter(F.col("source_type") == "sales_order").select(
        "invoice_id", "client_id", "issue_date", "due_date")
    days = days_between("_first", "issue_date")
    return (
        sales_inv.join(first, sales_inv.invoice_id == first._iid, "inner")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            (F.sum(days).cast("double") / F.count(days)).alias("avg_days_to_pay"),
            F.max(days).alias("max_days_to_pay"),
            F.count_if(F.col("_first") > F.col("due_date")).cast("long").alias("paid_late"),
        )
    )


DAYS_SALES_OUTSTANDING_SQL = """
with f as (select invoice_id, min(payment_date) as first_payment from payments group by 1)
select i.client_id, count(*) as invoices,
       cast(sum(f.first_payment - i.issue_date) as double) / count(f.first_payment - i.issue_date) as avg_days_to_pay,
       cast(max(f.first_payment - i.issue_date) as bigint) as max_days_to_pay,
       count(*) filter (where f.first_payment > i.due_date) as paid_late
from invoices i join f on f.invoice_id = i.invoice_id
where i.source_type = 'sales_order'
group by 1
"""
