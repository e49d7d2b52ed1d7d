"""Staging models: typed, renamed, row-preserving projections of raw tables.

Each model keeps every input row (repeated rows included), names every output
column it keeps, in order, and derives a few columns.  They are lazy: a mart
built on top of them is planned as one query, so Catalyst prunes columns and
pushes filters through them into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.functions import days_between, duration_hours, iso_date, norm_text, pct, round2, trim_ws

# Character set for TRIM in the DuckDB reference queries: the same white space
# the Spark models strip (space, tab, LF, CR, VT, FF, NEL, no-break space and
# the Unicode space separators).
SQL_WHITESPACE = (
    "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(133) || chr(160) || chr(5760)"
    " || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)"
    " || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)"
    " || chr(8287) || chr(12288))"
)


def stg_budgets(budgets: DataFrame) -> DataFrame:
    """Budgets with the remaining amount and the share spent, in percent.

    A zero budget gives a NULL percentage rather than a division error.
    """
    return budgets.select(
        "budget_id",
        "department_id",
        F.col("amount").alias("budget_amount"),
        F.col("spent").alias("budget_spent"),
        (F.col("amount") - F.col("spent")).alias("budget_remaining"),
        "fiscal_year",
        pct(F.col("spent"), F.col("amount")).alias("utilization_pct"),
    )


def stg_components(components: DataFrame) -> DataFrame:
    return components.select(
        "component_id",
        F.col("name").alias("component_name"),
        "category",
        "description",
        "price",
        "supplier_id",
    )


STG_COMPONENTS_SQL = """
select component_id, name as component_name, category, description, price, supplier_id
from components
"""


def stg_contractors(contractors: DataFrame) -> DataFrame:
    """Customers with the country trimmed of white space and upper-cased."""
    return contractors.select(
        "contractor_id",
        F.col("name").alias("contractor_name"),
        "client_type",
        "contact_name",
        "contact_email",
        "phone",
        norm_text("country").alias("country"),
    )


STG_CONTRACTORS_SQL = f"""
select contractor_id, name as contractor_name, client_type, contact_name, contact_email, phone,
       upper(trim(country, {SQL_WHITESPACE})) as country
from contractors
"""


def stg_departments(departments: DataFrame) -> DataFrame:
    return departments.select(
        "department_id",
        F.col("name").alias("department_name"),
        F.col("head").alias("head_employee_id"),
    )


STG_DEPARTMENTS_SQL = """
select department_id, name as department_name, head as head_employee_id from departments
"""


def stg_employee_attendance(attendance: DataFrame) -> DataFrame:
    """Attendance rows with the ISO date text read as a date; times stay text."""
    return attendance.select(
        "employee_id",
        iso_date("date").alias("attendance_date"),
        "status",
        "check_in",
        "check_out",
        "hours_worked",
    )


STG_EMPLOYEE_ATTENDANCE_SQL = """
select employee_id, try_cast(date as date) as attendance_date, status, check_in, check_out, hours_worked
from employee_attendance
"""


def stg_employees(employees: DataFrame) -> DataFrame:
    """Employees with a full name (NULL if a part is NULL) and a boolean active flag."""
    return employees.select(
        "employee_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "role",
        "salary",
        "department_id",
        F.col("hire_date").cast("date").alias("hire_date"),
        (F.col("is_active") != 0).alias("is_active"),
    )


STG_EMPLOYEES_SQL = """
select employee_id, first_name, last_name, first_name || ' ' || last_name as full_name,
       email, role, salary, department_id, cast(hire_date as date) as hire_date,
       is_active <> 0 as is_active
from employees
"""


def stg_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "invoice_id",
        "source_type",
        "source_id",
        F.col("client_id").cast("long").alias("client_id"),
        F.col("supplier_id").cast("long").alias("supplier_id"),
        "amount",
        "currency",
        F.col("issue_date").cast("date").alias("issue_date"),
        F.col("due_date").cast("date").alias("due_date"),
        "status",
    )


STG_INVOICES_SQL = """
select invoice_id, source_type, source_id, cast(client_id as bigint) as client_id,
       cast(supplier_id as bigint) as supplier_id, amount, currency, issue_date, due_date, status
from invoices
"""


def stg_milestones(milestones: DataFrame) -> DataFrame:
    """Milestones with days overdue: completion minus due date, negative when early."""
    return milestones.select(
        "milestone_id",
        "project_id",
        F.col("name").alias("milestone_name"),
        "description",
        F.col("due_date").cast("date").alias("due_date"),
        F.col("completed_date").cast("date").alias("completed_date"),
        "status",
        days_between("completed_date", "due_date").alias("days_overdue"),
    )


def stg_negotiation_rounds(rounds: DataFrame) -> DataFrame:
    """Typed round rows: the element's ISO date text becomes ``round_date``.

    Takes the flat round rows (see ``negotiation_rounds``).
    """
    return rounds.select(
        "negotiation_id",
        "round_number",
        iso_date("date").alias("round_date"),
        "proposed_by",
        "unit_price_proposed",
        "total_proposed",
        "outcome",
        "notes",
    )


STG_NEGOTIATION_ROUNDS_SQL = """
select n.negotiation_id, r.round_number, try_cast(r.date as date) as round_date, r.proposed_by,
       r.unit_price_proposed, r.total_proposed, r.outcome, r.notes
from negotiations n, unnest(n.rounds) as u(r)
"""


def discount_pct(final_unit_price, initial_list_price):
    """Discount off list price in percent, rounded to 2 decimals; NULL without a final price
    or a positive list price, negative when the final price is above list."""
    return F.when(
        final_unit_price.isNotNull() & (initial_list_price > 0),
        round2((F.lit(1.0) - final_unit_price / initial_list_price) * F.lit(100.0)),
    )


def stg_negotiations(headers: DataFrame) -> DataFrame:
    """Typed negotiation headers with ``discount_pct``.

    Takes documents or header rows; ``rounds`` is not carried.
    """
    return headers.select(
        "negotiation_id",
        "linked_order_id",
        "contractor",
        "product_code",
        "quantity",
        "initial_list_price",
        iso_date("start_date").alias("start_date"),
        iso_date("last_update").alias("last_update"),
        "num_rounds",
        "final_outcome",
        "final_unit_price",
        "final_total_value",
        "currency",
        "company_contact",
        "contractor_contact",
        discount_pct(F.col("final_unit_price"), F.col("initial_list_price")).alias("discount_pct"),
    )


SQL_DISCOUNT_PCT = """case when final_unit_price is not null and initial_list_price > 0
            then round((1 - final_unit_price / initial_list_price) * 100, 2) + 0.0 end"""

STG_NEGOTIATIONS_SQL = f"""
select negotiation_id, linked_order_id, contractor, product_code, quantity, initial_list_price,
       try_cast(start_date as date) as start_date, try_cast(last_update as date) as last_update,
       num_rounds, final_outcome, final_unit_price, final_total_value, currency,
       company_contact, contractor_contact,
       {SQL_DISCOUNT_PCT} as discount_pct
from negotiations
"""


def stg_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        "invoice_id",
        "amount",
        F.col("payment_date").cast("date").alias("payment_date"),
        "method",
    )


STG_PAYMENTS_SQL = """
select payment_id, invoice_id, amount, payment_date, method from payments
"""


def stg_production_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("line_id").alias("production_line_id"),
        F.col("name").alias("line_name"),
        "facility",
        F.col("supervisor").alias("supervisor_employee_id"),
    )


def stg_production_orders(orders: DataFrame) -> DataFrame:
    """Production orders with production days (NULL while the order is open)."""
    return orders.select(
        "prod_order_id",
        "product_id",
        "production_line_id",
        "quantity",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        "status",
        F.col("responsible").alias("responsible_employee_id"),
        days_between("end_date", "start_date").alias("production_days"),
    )


def stg_production_stages(stages: DataFrame) -> DataFrame:
    """Production stages with their fractional duration in hours."""
    return stages.select(
        "stage_id",
        "prod_order_id",
        "stage_name",
        F.col("start_time").cast("timestamp_ntz").alias("start_time"),
        F.col("end_time").cast("timestamp_ntz").alias("end_time"),
        F.col("responsible").alias("responsible_employee_id"),
        "status",
        duration_hours("start_time", "end_time").alias("duration_hours"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products with unit margin and a boolean active flag; the line id is dropped."""
    return products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "product_code",
        "product_class",
        "description",
        "max_range_km",
        "max_speed_ms",
        "base_unit_price",
        "unit_cost",
        (F.col("base_unit_price") - F.col("unit_cost")).alias("unit_margin"),
        (F.col("is_active") != 0).alias("is_active"),
        "created_at",
    )


STG_PRODUCTS_SQL = """
select product_id, name as product_name, product_code, product_class, description, max_range_km,
       max_speed_ms, base_unit_price, unit_cost,
       cast(base_unit_price - unit_cost as decimal(19,2)) as unit_margin,
       is_active <> 0 as is_active, created_at
from products
"""


def stg_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    """Purchase orders with lead time in whole days (NULL without both dates)."""
    return purchase_orders.select(
        "order_id",
        "component_id",
        "quantity",
        F.col("order_date").cast("date").alias("order_date"),
        F.col("delivery_date").cast("date").alias("delivery_date"),
        "status",
        F.col("responsible").alias("responsible_employee_id"),
        days_between("delivery_date", "order_date").alias("lead_time_days"),
    )


STG_PURCHASE_ORDERS_SQL = """
select order_id, component_id, quantity, order_date, delivery_date, status,
       responsible as responsible_employee_id,
       cast(delivery_date - order_date as bigint) as lead_time_days
from purchase_orders
"""


def stg_research_projects(projects: DataFrame) -> DataFrame:
    """Research projects with budget utilization (NULL for a zero budget)."""
    return projects.select(
        "project_id",
        F.col("name").alias("project_name"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("lead_researcher").alias("lead_researcher_employee_id"),
        "budget",
        "spent",
        pct(F.col("spent"), F.col("budget")).alias("budget_utilization_pct"),
        F.col("start_date").cast("date").alias("start_date"),
        "status",
        F.col("expected_end").cast("date").alias("expected_end_date"),
    )


def stg_sales_orders(sales_orders: DataFrame) -> DataFrame:
    """Sales orders with ``is_on_time``: delivered on or before the deadline.

    Comparison with a NULL date is NULL, so undelivered orders are neither on
    time nor late.
    """
    return sales_orders.select(
        "order_id",
        "contractor_id",
        "product_id",
        "quantity",
        "total_price",
        "currency",
        F.col("order_date").cast("date").alias("order_date"),
        F.col("delivery_deadline").cast("date").alias("delivery_deadline"),
        F.col("actual_delivery_date").cast("date").alias("actual_delivery_date"),
        "status",
        F.col("responsible").alias("responsible_employee_id"),
        (F.col("actual_delivery_date") <= F.col("delivery_deadline")).alias("is_on_time"),
    )


STG_SALES_ORDERS_SQL = """
select order_id, contractor_id, product_id, quantity, total_price, currency, order_date,
       delivery_deadline, actual_delivery_date, status, responsible as responsible_employee_id,
       actual_delivery_date <= delivery_deadline as is_on_time
from sales_orders
"""


def stg_suppliers(suppliers: DataFrame) -> DataFrame:
    """Suppliers with the country trimmed and upper-cased and the city trimmed."""
    return suppliers.select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        "contact_name",
        "contact_email",
        "phone",
        norm_text("country").alias("country"),
        trim_ws("city").alias("city"),
    )


STG_SUPPLIERS_SQL = f"""
select supplier_id, name as supplier_name, contact_name, contact_email, phone,
       upper(trim(country, {SQL_WHITESPACE})) as country, trim(city, {SQL_WHITESPACE}) as city
from suppliers
"""
