"""Declared schemas of every source table and the accepted status domains.

Sources are read with these schemas instead of inferring types, so a column
that is empty in one delivery keeps its type and text such as ``08:05`` or
``NA`` is never reinterpreted.  ``money`` is ``decimal(18,2)`` so that
distributed sums are exact.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
LONG = LongType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
TS = TimestampNTZType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    # Every column is nullable so that quality checks can see bad rows.
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


DEPARTMENTS = _schema(("department_id", LONG), ("name", TEXT), ("head", LONG))

EMPLOYEES = _schema(
    ("employee_id", LONG), ("first_name", TEXT), ("last_name", TEXT), ("hire_date", DATE),
    ("email", TEXT), ("role", TEXT), ("salary", MONEY), ("department_id", LONG),
    ("is_active", LONG),
)

EMPLOYEE_ATTENDANCE = _schema(
    ("employee_id", LONG), ("date", TEXT), ("status", TEXT), ("check_in", TEXT),
    ("check_out", TEXT), ("hours_worked", DOUBLE),
)

CONTRACTORS = _schema(
    ("contractor_id", LONG), ("name", TEXT), ("client_type", TEXT), ("contact_name", TEXT),
    ("contact_email", TEXT), ("phone", TEXT), ("country", TEXT),
)

PRODUCTS = _schema(
    ("product_id", LONG), ("name", TEXT), ("product_code", TEXT), ("product_class", TEXT),
    ("description", TEXT), ("max_range_km", LONG), ("max_speed_ms", LONG),
    ("base_unit_price", MONEY), ("unit_cost", MONEY), ("is_active", LONG),
    ("created_at", DATE), ("production_line_id", LONG),
)

SALES_ORDERS = _schema(
    ("order_id", LONG), ("contractor_id", LONG), ("quantity", LONG), ("total_price", MONEY),
    ("currency", TEXT), ("order_date", DATE), ("delivery_deadline", DATE),
    ("actual_delivery_date", DATE), ("status", TEXT), ("responsible", LONG), ("product_id", LONG),
)

SUPPLIERS = _schema(
    ("supplier_id", LONG), ("name", TEXT), ("contact_name", TEXT), ("contact_email", TEXT),
    ("phone", TEXT), ("country", TEXT), ("city", TEXT),
)

COMPONENTS = _schema(
    ("component_id", LONG), ("name", TEXT), ("category", TEXT), ("description", TEXT),
    ("price", MONEY), ("supplier_id", LONG),
)

PURCHASE_ORDERS = _schema(
    ("order_id", LONG), ("component_id", LONG), ("quantity", LONG), ("order_date", DATE),
    ("delivery_date", DATE), ("status", TEXT), ("responsible", LONG),
)

INVOICES = _schema(
    ("invoice_id", LONG), ("source_type", TEXT), ("source_id", LONG), ("client_id", LONG),
    ("supplier_id", LONG), ("amount", MONEY), ("currency", TEXT), ("issue_date", DATE),
    ("due_date", DATE), ("status", TEXT),
)

PAYMENTS = _schema(
    ("payment_id", LONG), ("invoice_id", LONG), ("amount", MONEY), ("payment_date", DATE),
    ("method", TEXT),
)

NEGOTIATION_ROUND = _schema(
    ("round_number", LONG), ("date", TEXT), ("proposed_by", TEXT),
    ("unit_price_proposed", DOUBLE), ("total_proposed", DOUBLE), ("outcome", TEXT),
    ("notes", TEXT),
)

# Scalar fields of a negotiation document, in document order; ``rounds`` sits
# between num_rounds and final_outcome.
NEGOTIATION_HEADER_FIELDS: list[tuple[str, DataType]] = [
    ("negotiation_id", TEXT), ("linked_order_id", LONG), ("contractor", TEXT),
    ("product_code", TEXT), ("quantity", LONG), ("initial_list_price", DOUBLE),
    ("start_date", TEXT), ("last_update", TEXT), ("num_rounds", LONG),
    ("final_outcome", TEXT), ("final_unit_price", DOUBLE), ("final_total_value", DOUBLE),
    ("currency", TEXT), ("company_contact", TEXT), ("contractor_contact", TEXT),
]

NEGOTIATION_HEADERS = _schema(*NEGOTIATION_HEADER_FIELDS)

NEGOTIATIONS = _schema(
    *NEGOTIATION_HEADER_FIELDS[:9],
    ("rounds", ArrayType(NEGOTIATION_ROUND, True)),
    *NEGOTIATION_HEADER_FIELDS[9:],
)

NEGOTIATION_ROUNDS = _schema(("negotiation_id", TEXT), *[(f.name, f.dataType) for f in NEGOTIATION_ROUND])

# Tables of the production, finance-planning and research side.
PRODUCTION_LINES = _schema(("line_id", LONG), ("name", TEXT), ("facility", TEXT), ("supervisor", LONG))

PRODUCTION_ORDERS = _schema(
    ("prod_order_id", LONG), ("product_id", LONG), ("production_line_id", LONG),
    ("quantity", LONG), ("start_date", DATE), ("end_date", DATE), ("status", TEXT),
    ("responsible", LONG),
)

PRODUCTION_STAGES = _schema(
    ("stage_id", LONG), ("prod_order_id", LONG), ("stage_name", TEXT), ("start_time", TS),
    ("end_time", TS), ("responsible", LONG), ("status", TEXT),
)

BUDGETS = _schema(
    ("budget_id", LONG), ("department_id", LONG), ("amount", MONEY), ("spent", MONEY),
    ("fiscal_year", LONG),
)

RESEARCH_PROJECTS = _schema(
    ("project_id", LONG), ("name", TEXT), ("product_id", LONG), ("lead_researcher", LONG),
    ("budget", MONEY), ("spent", MONEY), ("start_date", DATE), ("expected_end", DATE),
    ("status", TEXT),
)

MILESTONES = _schema(
    ("milestone_id", LONG), ("project_id", LONG), ("name", TEXT), ("description", TEXT),
    ("due_date", DATE), ("completed_date", DATE), ("status", TEXT),
)

# Lookup files loaded as seeds.
SEED_PRODUCT_CATALOG = _schema(
    ("product_code", TEXT), ("product_name", TEXT), ("product_class", TEXT),
    ("product_type", TEXT), ("max_range_km", LONG), ("max_speed_ms", LONG),
)

SEED_COMPONENT_CATEGORIES = _schema(
    ("category_name", TEXT), ("description", TEXT), ("category_group", TEXT),
)

# The ten flat operational tables delivered by the operational database.
OPERATIONAL_TABLES: dict[str, StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "contractors": CONTRACTORS,
    "products": PRODUCTS,
    "sales_orders": SALES_ORDERS,
    "suppliers": SUPPLIERS,
    "components": COMPONENTS,
    "purchase_orders": PURCHASE_ORDERS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
}

# Every source table, including the document and attendance feeds.
SOURCE_TABLES: dict[str, StructType] = {
    **OPERATIONAL_TABLES,
    "negotiations": NEGOTIATIONS,
    "employee_attendance": EMPLOYEE_ATTENDANCE,
}

PLANNING_TABLES: dict[str, StructType] = {
    "production_lines": PRODUCTION_LINES,
    "production_orders": PRODUCTION_ORDERS,
    "production_stages": PRODUCTION_STAGES,
    "budgets": BUDGETS,
    "research_projects": RESEARCH_PROJECTS,
    "milestones": MILESTONES,
}

# Accepted values of the status-like columns (the quality checks use these).
SALES_ORDER_STATUSES = ["draft", "active", "fulfilled", "terminated"]
SALES_ORDER_CURRENCIES = ["USD", "EUR"]
PURCHASE_ORDER_STATUSES = ["ordered", "shipped", "delivered", "partially_delivered", "cancelled"]
PRODUCTION_ORDER_STATUSES = ["planned", "in_progress", "completed", "cancelled"]
INVOICE_SOURCE_TYPES = ["sales_order", "purchase_order"]
INVOICE_STATUSES = ["issued", "paid", "overdue", "cancelled"]
NEGOTIATION_OUTCOMES = ["contract_signed", "deal_lost", "still_negotiating"]
ROUND_OUTCOMES = ["counter_offered", "accepted", "rejected"]
PAYMENT_METHODS = ["bank_transfer", "wire", "escrow", "letter_of_credit"]
ATTENDANCE_STATUSES = ["present", "remote", "sick_leave", "vacation", "business_trip", "absent"]
