"""Small hand-built inputs with the awkward rows: NULLs, ties, gaps and unknown keys."""

import datetime as dt
from decimal import Decimal

import pytest

from hangar import schemas
from hangar.functions import pct, round2
from hangar.operators import marts, negotiations, quality, staging
from hangar.operators.attendance import attendance_absence_spells
from hangar.operators.derive import workday_calendar

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


def sales(spark, data):
    # (order_id, contractor_id, quantity, total_price, status, product_id, order_date)
    full = [(o, c, q, money(p), "USD", d, d, None, s, 1, pid) for o, c, q, p, s, pid, d in data]
    return staging.stg_sales_orders(rows(spark, schemas.SALES_ORDERS, full))


def test_budget_status_bands(spark):
    b = rows(spark, schemas.BUDGETS, [
        (1, 1, money(100000), money(75000), 2025), (2, 1, money(100000), money(75010), 2025),
        (3, 1, money(100000), money(90004), 2025), (4, 1, money(100000), money(90010), 2025),
        (5, 1, money(100000), None, 2025), (6, 1, money(0), money(5), 2025),
    ])
    d = rows(spark, schemas.DEPARTMENTS, [(1, "Flight test", None)])
    out = marts.mart_budget_utilization(staging.stg_budgets(b), staging.stg_departments(d))
    got = {r.budget_id: (r.utilization_pct, r.budget_status) for r in out.collect()}
    assert got == {1: (75.0, "healthy"), 2: (75.01, "warning"), 3: (90.0, "warning"), 4: (90.01, "critical"),
                   5: (None, "healthy"), 6: (None, "critical")}


def test_staging_derivations(spark):
    # Made-up employee names with non-ASCII letters.
    e = rows(spark, schemas.EMPLOYEES, [(1, "Åse", None, D(2024, 1, 2), None, None, None, 1, 1),
                                        (2, "Jörg", "Nuñez", D(2024, 1, 2), None, None, None, 1, 0)])
    got = {r.employee_id: (r.full_name, r.is_active) for r in staging.stg_employees(e).collect()}
    assert got == {1: (None, True), 2: ("Jörg Nuñez", False)}

    m = rows(spark, schemas.MILESTONES, [(1, 1, "m", None, D(2025, 3, 10), D(2025, 3, 7), "completed"),
                                         (2, 1, "m", None, D(2025, 3, 10), None, "in_progress")])
    assert [r.days_overdue for r in staging.stg_milestones(m).orderBy("milestone_id").collect()] == [-3, None]

    p = rows(spark, schemas.RESEARCH_PROJECTS, [(1, "p", None, 1, money(0), money(10), None, None, "active")])
    assert staging.stg_research_projects(p).first().budget_utilization_pct is None


@pytest.mark.parametrize("tz", ["UTC", "Europe/Oslo", "America/New_York"])
def test_stage_duration_ignores_time_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        s = rows(spark, schemas.PRODUCTION_STAGES, [
            (1, 1, "assembly", dt.datetime(2025, 3, 30, 0, 0), dt.datetime(2025, 3, 30, 6, 30), 1, "completed"),
            (2, 1, "assembly", dt.datetime(2025, 3, 9, 0, 0), None, 1, "in_progress")])
        got = [r.duration_hours for r in staging.stg_production_stages(s).orderBy("stage_id").collect()]
        assert got == [6.5, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_on_time_flag_is_three_valued(spark):
    so = rows(spark, schemas.SALES_ORDERS, [
        (1, 1, 1, money(1), "USD", D(2025, 1, 1), D(2025, 2, 1), D(2025, 2, 1), "fulfilled", 1, 1),
        (2, 1, 1, money(1), "USD", D(2025, 1, 1), D(2025, 2, 1), D(2025, 2, 2), "fulfilled", 1, 1),
        (3, 1, 1, money(1), "USD", D(2025, 1, 1), D(2025, 2, 1), None, "active", 1, 1)])
    got = [r.is_on_time for r in staging.stg_sales_orders(so).orderBy("order_id").collect()]
    assert got == [True, False, None]


def test_discount_cases(spark):
    docs = rows(spark, schemas.NEGOTIATION_HEADERS, [
        ("N1", None, "a", "P", 1, 100.0, None, None, 1, "contract_signed", 105.0, 105.0, "USD", None, None),
        ("N2", None, "a", "P", 1, 0.0, None, None, 1, "contract_signed", 5.0, 5.0, "USD", None, None),
        ("N3", None, "a", "P", 1, 100.0, None, None, 1, "deal_lost", None, None, "USD", None, None),
        ("N4", None, "a", "P", 1, 100.0, None, None, 1, "contract_signed", 100.0, 100.0, "USD", None, None)])
    got = {r.negotiation_id: r.discount_pct for r in staging.stg_negotiations(docs).collect()}
    assert got == {"N1": -5.0, "N2": None, "N3": None, "N4": 0.0}
    assert str(got["N4"]) == "0.0"


def test_rounding_helpers(spark):
    df = spark.createDataFrame([(1, 32, 1.005), (2, 3, 2.675), (0, 0, -0.001)], "a long, b long, x double")
    got = df.select(pct("a", "b").alias("p"), round2("x").alias("r")).collect()
    assert [(r.p, r.r) for r in got] == [(3.13, 1.0), (66.67, 2.68), (None, 0.0)]


def test_sales_summary_and_revenue_status_filters(spark):
    so = sales(spark, [
        (1, 1, 1, 10, "terminated", 1, D(2025, 1, 5)),
        (2, 1, 1, 20, "cancelled", 1, D(2025, 1, 6)),
        (3, 1, 1, 40, None, 1, D(2025, 1, 7)),
    ])
    p = staging.stg_products(rows(spark, schemas.PRODUCTS, [(1, "Kite", "K-1", "cargo", None, 1, 1, money(1),
                                                             money(1), 1, D(2024, 1, 1), 1)]))
    c = staging.stg_contractors(rows(spark, schemas.CONTRACTORS, [(1, "Aero", "research", None, None, None, " norway ")]))
    s = marts.mart_sales_summary(so, p).collect()
    assert [(r.total_orders, float(r.total_revenue)) for r in s] == [(1, 10.0)]
    r = marts.mart_revenue_by_contractor(so, c).collect()
    assert [(r.contractor_id, r.country, r.total_orders, float(r.total_revenue)) for r in r] == [(1, "NORWAY", 1, 20.0)]


def test_unknown_products_and_customers(spark):
    so = sales(spark, [(1, 98, 1, 10, "fulfilled", 41, D(2025, 1, 5)),
                       (2, 99, 1, 20, "fulfilled", 977, D(2025, 1, 6))])
    p = staging.stg_products(rows(spark, schemas.PRODUCTS, []))
    c = staging.stg_contractors(rows(spark, schemas.CONTRACTORS, []))
    assert marts.mart_sales_summary(so, p).count() == 2
    r = marts.mart_revenue_by_contractor(so, c).collect()
    assert len(r) == 1 and r[0].contractor_id is None and r[0].total_orders == 2 and r[0].revenue_rank == 1


def test_dense_rank_and_rank_leave_the_right_gaps(spark):
    so = sales(spark, [(1, 1, 1, 10, "fulfilled", 1, D(2025, 1, 1)), (2, 2, 1, 10, "fulfilled", 1, D(2025, 1, 1)),
                       (3, 3, 1, 5, "fulfilled", 1, D(2025, 1, 1))])
    c = staging.stg_contractors(rows(spark, schemas.CONTRACTORS, [(i, f"c{i}", None, None, None, None, None)
                                                                  for i in (1, 2, 3)]))
    got = sorted((r.contractor_id, r.revenue_rank) for r in marts.mart_revenue_by_contractor(so, c).collect())
    assert got == [(1, 1), (2, 1), (3, 2)]
    po = rows(spark, schemas.PURCHASE_ORDERS, [(i, comp, 1, D(2025, 1, 1), None, "ordered", 1)
                                               for i, comp in [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)]])
    comp = rows(spark, schemas.COMPONENTS, [(i, "x", "airframe", None, money(1), i) for i in (1, 2, 3)])
    sup = rows(spark, schemas.SUPPLIERS, [(i, f"s{i}", None, None, None, None, None) for i in (1, 2, 3)])
    card = marts.mart_supplier_scorecard(staging.stg_purchase_orders(po), staging.stg_components(comp),
                                         staging.stg_suppliers(sup))
    assert sorted((r.supplier_id, r.rank_by_order_volume) for r in card.collect()) == [(1, 1), (2, 1), (3, 3)]


def test_status_funnel_with_only_active_orders(spark):
    so = sales(spark, [(1, 1, 1, 10, "active", 1, D(2025, 1, 1))])
    p = staging.stg_products(rows(spark, schemas.PRODUCTS, []))
    r = marts.mart_order_status_overview(so, p).first()
    assert (r.draft_orders, r.fulfilled_orders, float(r.draft_value), float(r.fulfilled_value),
            r.fulfillment_rate_pct) == (0, 0, 0.0, 0.0, 0.0)


def test_negotiation_rank_puts_missing_value_last(spark):
    docs = rows(spark, schemas.NEGOTIATION_HEADERS, [
        ("N1", None, "Lost Co", "P", 1, 100.0, None, None, 2, "deal_lost", None, None, "USD", None, None),
        ("N2", None, "Won Co", "P", 1, 100.0, None, None, 3, "contract_signed", 90.0, 900.0, "USD", None, None)])
    got = {r.contractor: r for r in marts.mart_negotiation_analytics(staging.stg_negotiations(docs)).collect()}
    lost = got["Lost Co"]
    assert (lost.win_rate_pct, lost.total_contract_value, lost.avg_discount_pct, lost.contractor_rank_by_value) == \
        (0.0, None, None, 2)
    assert got["Won Co"].contractor_rank_by_value == 1


def test_rolling_means_skip_missing_averages(spark):
    # Five production statuses of one line and product whose averages are NULL, 10, NULL, 30, 50.
    data = []
    for i, (status, days) in enumerate([("a", None), ("b", 10), ("c", None), ("d", 30), ("e", 50)]):
        end = None if days is None else D(2025, 1, 1) + dt.timedelta(days=days)
        data.append((i, 1, 1, 1, D(2025, 1, 1), end, status, 1))
    po = staging.stg_production_orders(rows(spark, schemas.PRODUCTION_ORDERS, data))
    out = marts.mart_production_performance(po, staging.stg_products(rows(spark, schemas.PRODUCTS, [])))
    got = [r.rolling_avg_production_days for r in out.orderBy("status").collect()]
    assert got == [None, 10.0, 10.0, 20.0, 40.0]


def test_cash_flow_running_total_spans_methods(spark):
    pay = rows(spark, schemas.PAYMENTS, [(1, 1, money(10), D(2025, 1, 3), "wire"),
                                         (2, 1, money(20), D(2025, 1, 9), "escrow"),
                                         (3, 1, money(5), D(2025, 2, 1), "wire")])
    inv = rows(spark, schemas.INVOICES, [(1, "sales_order", 1, 1, None, money(35), "USD", None, None, "paid")])
    out = marts.mart_payment_analytics(staging.stg_payments(pay), staging.stg_invoices(inv))
    got = sorted((r.payment_month, r.payment_method, float(r.cumulative_amount)) for r in out.collect())
    assert got == [(D(2025, 1, 1), "escrow", 30.0), (D(2025, 1, 1), "wire", 30.0), (D(2025, 2, 1), "wire", 35.0)]


def test_research_project_without_milestones(spark):
    rp = rows(spark, schemas.RESEARCH_PROJECTS, [(1, "p", None, 1, money(10), money(5), None, None, "active")])
    out = marts.mart_research_overview(staging.stg_research_projects(rp),
                                       staging.stg_milestones(rows(spark, schemas.MILESTONES, [])),
                                       staging.stg_products(rows(spark, schemas.PRODUCTS, []))).first()
    assert (out.total_milestones, out.completed_milestones, out.milestone_completion_pct, out.avg_days_overdue,
            out.product_name) == (0, 0, None, None, None)


def test_attendance_previous_month_skips_gaps(spark):
    att = rows(spark, schemas.EMPLOYEE_ATTENDANCE, [
        (1, "2025-01-06", "present", "08:00", "16:00", 8.0), (1, "2025-01-07", "remote", "08:00", "16:00", 8.0),
        (1, "2025-01-08", "sick_leave", None, None, 0.0), (1, "2025-01-09", "vacation", None, None, 0.0),
        (1, "2025-03-03", "present", "08:00", "16:00", 8.0)])
    emp = staging.stg_employees(rows(spark, schemas.EMPLOYEES, [(1, "A", "B", D(2024, 1, 1), None, None, None, 7, 1)]))
    out = {r.attendance_month: r for r in marts.mart_employee_attendance(staging.stg_employee_attendance(att), emp).collect()}
    jan, mar = out[D(2025, 1, 1)], out[D(2025, 3, 1)]
    assert (jan.attendance_rate_pct, jan.avg_hours_worked, jan.sick_days, jan.active_employees) == (25.0, 4.0, 1, 1)
    assert jan.prev_month_attendance_rate is None and mar.prev_month_attendance_rate == 25.0


def test_empty_rounds_survive_split_and_nest(spark):
    docs = rows(spark, schemas.NEGOTIATIONS, [
        ("N1", None, "a", "P", 1, 1.0, "2025-01-01", "2025-01-02", 0, [], "still_negotiating", None, None,
         "USD", None, None),
        ("N2", 5, "b", "P", 1, 1.0, "2025-01-01", "2025-01-03", 2,
         [(2, "2025-01-03", "company", 1.0, 1.0, "accepted", None),
          (1, "2025-01-02", "contractor", 0.9, 0.9, "counter_offered", "long note " * 50)],
         "contract_signed", 1.0, 1.0, "USD", None, None)])
    headers, rnds = negotiations.negotiation_headers(docs), negotiations.negotiation_rounds(docs)
    assert headers.count() == 2 and rnds.count() == 2
    nested = {r.negotiation_id: r for r in negotiations.nest_negotiations(headers, rnds).collect()}
    assert nested["N1"].rounds == []
    assert [x.round_number for x in nested["N2"].rounds] == [1, 2]


def test_checks_ignore_nulls_except_not_null(spark):
    df = spark.createDataFrame([(None,), (None,), ("draft",)], "status string")
    parent = spark.createDataFrame([("draft",)], "status string")
    assert quality.check_unique(df, "status").count() == 0
    assert quality.check_accepted_values(df, "status", ["draft"]).count() == 0
    assert quality.check_relationships(df, "status", parent, "status").count() == 0
    assert quality.check_not_null(df, "status").count() == 2


def test_relationship_rows_reported_once_with_repeated_parent_keys(spark):
    child = spark.createDataFrame([(1, 7), (2, 8)], "id long, ref long")
    parent = spark.createDataFrame([(8,), (8,)], "k long")
    assert [r.id for r in quality.check_relationships(child, "ref", parent, "k").collect()] == [1]


def test_workday_calendar_bounds(spark):
    emp = rows(spark, schemas.EMPLOYEES, [(1, "a", "b", D(2025, 1, 3), None, None, None, 1, 1),
                                          (2, "a", "b", D(2026, 5, 1), None, None, None, 1, 1),
                                          (3, "a", "b", None, None, None, None, 1, 1)])
    got = sorted((r.employee_id, r.work_date) for r in workday_calendar(emp, "2025-01-01", "2025-01-06").collect())
    assert got == [(1, D(2025, 1, 3)), (1, D(2025, 1, 6))]


def test_sick_spells_bridge_weekends_and_ignore_repeats(spark):
    att = rows(spark, schemas.EMPLOYEE_ATTENDANCE, [
        (1, "2025-01-09", "sick_leave", None, None, 0.0), (1, "2025-01-10", "sick_leave", None, None, 0.0),
        (1, "2025-01-10", "sick_leave", None, None, 0.0), (1, "2025-01-10", "present", None, None, 8.0),
        (1, "2025-01-13", "sick_leave", None, None, 0.0), (1, "2025-01-15", "sick_leave", None, None, 0.0)])
    got = sorted((r.start_date, r.end_date, r.workdays) for r in attendance_absence_spells(att).collect())
    assert got == [(D(2025, 1, 9), D(2025, 1, 13), 3), (D(2025, 1, 15), D(2025, 1, 15), 1)]


def test_latest_versions_is_idempotent_and_prefers_longer_rounds(spark):
    r1 = [(1, "2025-01-02", "company", 1.0, 1.0, "counter_offered", None)]
    r2 = r1 + [(2, "2025-01-03", "contractor", 1.0, 1.0, "accepted", None)]
    docs = rows(spark, schemas.NEGOTIATIONS, [
        ("N1", None, "a", "P", 1, 1.0, "2025-01-01", "2025-01-03", 1, r1, "still_negotiating", None, None, "USD", None, None),
        ("N1", None, "a", "P", 1, 1.0, "2025-01-01", "2025-01-03", 2, r2, "contract_signed", 1.0, 1.0, "USD", None, None),
        ("N1", None, "a", "P", 1, 1.0, "2025-01-01", None, 3, r2 + r2, "deal_lost", None, None, "USD", None, None),
        (None, None, "a", "P", 1, 1.0, "2025-01-01", "2025-01-09", 1, r1, "deal_lost", None, None, "USD", None, None)])
    once = negotiations.negotiation_latest_versions(docs)
    got = once.collect()
    assert len(got) == 1 and got[0].num_rounds == 2
    assert negotiations.negotiation_latest_versions(once).exceptAll(once).count() == 0


def test_workday_calendar_with_leaving_dates(spark):
    # Hired on a Friday and leaving the next Monday gives two working days.
    emp = spark.createDataFrame([(1, D(2025, 1, 3), D(2025, 1, 6)), (2, D(2025, 1, 3), None)],
                                "employee_id long, hire_date date, left_on date")
    got = sorted((r.employee_id, r.work_date) for r in
                 workday_calendar(emp, "2025-01-01", "2025-01-07", leaving_column="left_on").collect())
    assert got == [(1, D(2025, 1, 3)), (1, D(2025, 1, 6)), (2, D(2025, 1, 3)), (2, D(2025, 1, 6)),
                   (2, D(2025, 1, 7))]
