"""Allocation, account statements and invoice matching over invented rows with one very large product or client."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from hangar.operators.allocation import allocate_production_to_orders
from hangar.operators.finance import customer_account_statement, purchase_invoice_match, receivables_by_contractor


@pytest.fixture(autouse=True)
def several_ranges(spark):
    # Without this, small tables would be one range and nothing would be carried over.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_orders_are_served_by_deadline(spark):
    rng = random.Random(4)
    days = [None] + [dt.date(2026, 1, 1) + dt.timedelta(d) for d in range(30)]
    orders = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(days), rng.choice([None, -3, 0, 5, 9, 40]),
               rng.choice(["active", "active", "draft", None])) for i in range(900)]
    made = [(1, 2000, "planned"), (1, 517, "in_progress"), (1, 9999, "completed"), (2, 10**6, "planned"), (3, None, "planned"),
            (3, -5, "planned"), (None, 100, "planned"), (7, 5, "planned")]
    got = {r.order_id: r for r in allocate_production_to_orders(
        spark.createDataFrame(made, "product_id long, quantity long, status string"),
        spark.createDataFrame(orders, "order_id long, product_id long, delivery_deadline date, quantity long, status string")).collect()}
    left = {1: 2517, 2: 10**6}
    active = sorted((o for o in orders if o[4] == "active"), key=lambda o: (o[2] is None, o[2] or days[1], o[0]))
    assert set(got) == {o[0] for o in active}
    for order_id, product, deadline, quantity, _ in active:
        needed = max(quantity or 0, 0)
        covered = min(needed, left.get(product, 0))
        if covered:
            left[product] -= covered
        r = got[order_id]
        assert (r.covered_units, r.short_units, r.quantity, r.delivery_deadline) == (covered, needed - covered, quantity, deadline)


def test_last_balance_is_what_the_customer_owes(spark):
    rng = random.Random(8)
    day = lambda: rng.choice([None] + [dt.date(2026, 1, d) for d in range(1, 20)])
    money = lambda: Decimal(rng.randrange(-500, 9000)) / 100
    invoices = [(i, rng.choice(["sales_order", "sales_order", "purchase_order", None]), rng.choice([7, 7, 8, 9, None]), money(), day(),
                 rng.choice(["paid", "cancelled", None])) for i in range(400)]
    payments = [(i, rng.choice([5, rng.randrange(450)]), money(), day()) for i in range(600)]
    inv = spark.createDataFrame(invoices, "invoice_id long, source_type string, client_id long, amount decimal(18,2), issue_date date, status string")
    pay = spark.createDataFrame(payments, "payment_id long, invoice_id long, amount decimal(18,2), payment_date date")
    got = customer_account_statement(inv, pay).collect()
    by_client = {}
    for r in got:
        by_client.setdefault(r.client_id, []).append(r)
    last = {}
    for client, entries in by_client.items():
        balance = 0
        for r in sorted(entries, key=lambda r: (r.entry_date is None, r.entry_date or dt.date.min, r.entry_type, r.entry_id)):
            balance += r.amount
            assert r.balance == balance
        last[client] = balance
    assert last == {r.client_id: r.outstanding for r in receivables_by_contractor(inv, pay).collect()}


def test_each_match_result(spark):
    orders = [(1, 1, 2, "delivered"), (2, 1, 2, "partially_delivered"), (3, 1, 2, "delivered"), (4, 1, 2, "ordered"),
              (5, None, 2, "delivered"), (6, 1, 2, "ordered"), (7, 1, 2, None)]
    # Order 1 is billed in two parts, 3 only by a cancelled invoice, 9 does not exist.
    invoices = [(10, 1, 15, "paid"), (11, 1, 5, None), (12, 2, 19, "paid"), (13, 3, 20, "cancelled"), (14, 4, 20, "paid"),
                (15, 5, 20, "paid"), (16, 9, 1, "paid"), (17, None, 1, "paid"), (18, 7, None, "paid")]
    got = purchase_invoice_match(
        spark.createDataFrame(orders, "order_id long, component_id long, quantity long, status string"),
        spark.createDataFrame([(1, Decimal("10.00"))], "component_id long, price decimal(18,2)"),
        spark.createDataFrame([(i, "purchase_order", s, None if a is None else Decimal(a), t) for i, s, a, t in invoices],
                              "invoice_id long, source_type string, source_id long, amount decimal(18,2), status string"),
        spark.createDataFrame([(1, 10, Decimal(3)), (2, 10, Decimal(4)), (3, 16, Decimal(1)), (4, None, Decimal(1))],
                              "payment_id long, invoice_id long, amount decimal(18,2)")).collect()
    assert {r.order_id: (r.match_result, r.invoiced, r.paid) for r in got} == {
        1: ("matched", 20, 7), 2: ("amount_differs", 19, 0), 3: ("not_invoiced", 0, 0), 4: ("not_received", 20, 0),
        5: ("amount_differs", 20, 0), 9: ("unknown_order", 1, 1), 7: ("not_received", 0, 0)}
