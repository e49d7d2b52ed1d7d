"""Entry points over a folder of source tables: each takes ``(spark, data_dir)``.

``data_dir`` holds one ``<table>.parquet`` per source table.  Each function
reads the tables it needs with their declared schemas, builds the result
lazily and, where the result is a stored table (marts, landed tables,
current documents), replaces that table whole and returns it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hangar import schemas
from hangar.operators import allocation, approx, attendance, derive, finance, insights, learning, marts, negotiations, production, quality
from hangar.plans import jobs
from hangar.plans.models import STAGING_MODELS, build_staging
from hangar.sources import files
from hangar.sources.tables import publish_mart, read_table, replace_table, warehouse_dir
from hangar.streaming import jobs as streams


def _raw(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _stg(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return build_staging(_raw(spark, data_dir, STAGING_MODELS[model][1]), model)


# ---- staging models ---------------------------------------------------------

def stg_budgets(spark, data_dir): return _stg(spark, data_dir, "stg_budgets")
def stg_milestones(spark, data_dir): return _stg(spark, data_dir, "stg_milestones")
def stg_production_orders(spark, data_dir): return _stg(spark, data_dir, "stg_production_orders")
def stg_research_projects(spark, data_dir): return _stg(spark, data_dir, "stg_research_projects")
def stg_components(spark, data_dir): return _stg(spark, data_dir, "stg_components")
def stg_contractors(spark, data_dir): return _stg(spark, data_dir, "stg_contractors")
def stg_departments(spark, data_dir): return _stg(spark, data_dir, "stg_departments")
def stg_employee_attendance(spark, data_dir): return _stg(spark, data_dir, "stg_employee_attendance")
def stg_employees(spark, data_dir): return _stg(spark, data_dir, "stg_employees")
def stg_invoices(spark, data_dir): return _stg(spark, data_dir, "stg_invoices")
def stg_negotiation_rounds(spark, data_dir): return _stg(spark, data_dir, "stg_negotiation_rounds")
def stg_negotiations(spark, data_dir): return _stg(spark, data_dir, "stg_negotiations")
def stg_payments(spark, data_dir): return _stg(spark, data_dir, "stg_payments")
def stg_products(spark, data_dir): return _stg(spark, data_dir, "stg_products")
def stg_purchase_orders(spark, data_dir): return _stg(spark, data_dir, "stg_purchase_orders")
def stg_sales_orders(spark, data_dir): return _stg(spark, data_dir, "stg_sales_orders")
def stg_suppliers(spark, data_dir): return _stg(spark, data_dir, "stg_suppliers")


# ---- marts (stored, replaced whole) -----------------------------------------

def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, models = jobs.MART_BUILDERS[name]
    raw = _raw(spark, data_dir, *{STAGING_MODELS[m][1] for m in models})
    return publish_mart(jobs.build_mart(raw, name), name)


def mart_production_performance(spark, data_dir): return _mart(spark, data_dir, "mart_production_performance")
def mart_budget_utilization(spark, data_dir): return _mart(spark, data_dir, "mart_budget_utilization")
def mart_research_overview(spark, data_dir): return _mart(spark, data_dir, "mart_research_overview")
def mart_sales_summary(spark, data_dir): return _mart(spark, data_dir, "mart_sales_summary")
def mart_revenue_by_contractor(spark, data_dir): return _mart(spark, data_dir, "mart_revenue_by_contractor")
def mart_order_status_overview(spark, data_dir): return _mart(spark, data_dir, "mart_order_status_overview")
def mart_negotiation_analytics(spark, data_dir): return _mart(spark, data_dir, "mart_negotiation_analytics")
def mart_supplier_scorecard(spark, data_dir): return _mart(spark, data_dir, "mart_supplier_scorecard")
def mart_payment_analytics(spark, data_dir): return _mart(spark, data_dir, "mart_payment_analytics")
def mart_employee_attendance(spark, data_dir): return _mart(spark, data_dir, "mart_employee_attendance")


def sales_by_country_month(spark, data_dir):
    return marts.monthly_revenue_by_country(_stg(spark, data_dir, "stg_sales_orders"),
                                            _t(spark, data_dir, "contractors"))


# ---- quality ----------------------------------------------------------------

def check_unique(spark, data_dir):
    return quality.check_unique(_t(spark, data_dir, "negotiations"), "negotiation_id")


def check_not_null(spark, data_dir):
    return quality.check_not_null(_t(spark, data_dir, "sales_orders"), "product_id")


def check_accepted_values(spark, data_dir):
    return quality.check_accepted_values(_t(spark, data_dir, "sales_orders"), "status",
                                         schemas.SALES_ORDER_STATUSES)


def check_relationships(spark, data_dir):
    return quality.check_relationships(_t(spark, data_dir, "sales_orders"), "product_id",
                                       _t(spark, data_dir, "products"), "product_id")


def quality_report(spark, data_dir):
    models = {c.model for c in quality.DEFAULT_CHECKS} | {c.parent for c in quality.DEFAULT_CHECKS if c.parent}
    return quality.run_checks(_raw(spark, data_dir, *sorted(models)))


def row_count_audit(spark, data_dir):
    return quality.row_count_audit(_raw(spark, data_dir, *quality.AUDITED_TABLES))


def orphan_reference_report(spark, data_dir):
    names = {r[0] for r in quality.REFERENCES} | {r[2] for r in quality.REFERENCES}
    return quality.orphan_reference_report(_raw(spark, data_dir, *sorted(names)))


# ---- derivations ------------------------------------------------------------

def enrich_sales_orders(spark, data_dir):
    t = _raw(spark, data_dir, "sales_orders", "contractors", "products")
    return derive.enrich_sales_orders(t["sales_orders"], t["contractors"], t["products"])


def derive_invoices(spark, data_dir):
    t = _raw(spark, data_dir, "sales_orders", "purchase_orders", "components")
    return derive.derive_invoices(t["sales_orders"], t["purchase_orders"], t["components"])


def derive_payments(spark, data_dir):
    return derive.derive_payments(_t(spark, data_dir, "invoices"))


def assign_department_heads(spark, data_dir):
    return derive.assign_department_heads(_t(spark, data_dir, "departments"), _t(spark, data_dir, "employees"))


def workday_calendar(spark, data_dir):
    return derive.workday_calendar(_t(spark, data_dir, "employees"))


def workforce_summary(spark, data_dir):
    return derive.workforce_summary(_t(spark, data_dir, "employees"))


# ---- negotiations -----------------------------------------------------------

def negotiation_headers(spark, data_dir):
    return negotiations.negotiation_headers(_t(spark, data_dir, "negotiations"))


def negotiation_rounds(spark, data_dir):
    return negotiations.negotiation_rounds(_t(spark, data_dir, "negotiations"))


def negotiation_latest_versions(spark, data_dir):
    current = negotiations.negotiation_latest_versions(_t(spark, data_dir, "negotiations"))
    replace_table(current, "negotiation_current", database="curated", count=False)
    return spark.table("curated.negotiation_current")


def nest_negotiations(spark, data_dir):
    current = negotiations.negotiation_latest_versions(_t(spark, data_dir, "negotiations"))
    return negotiations.nest_negotiations(negotiations.negotiation_headers(current),
                                          negotiations.negotiation_rounds(current))


def negotiation_outcomes(spark, data_dir):
    return negotiations.negotiation_outcomes(_t(spark, data_dir, "negotiations"))


def negotiation_outcome_counts(spark, data_dir):
    return negotiations.negotiation_outcome_counts(_t(spark, data_dir, "negotiations"))


def negotiation_contractor_match(spark, data_dir):
    return negotiations.negotiation_contractor_match(_t(spark, data_dir, "negotiations"),
                                                     _t(spark, data_dir, "contractors"))


def negotiation_concessions_by_round(spark, data_dir):
    return negotiations.negotiation_concessions_by_round(_t(spark, data_dir, "negotiations"))


def signed_deal_price_check(spark, data_dir):
    return negotiations.signed_deal_price_check(_t(spark, data_dir, "negotiations"),
                                                _t(spark, data_dir, "sales_orders"))


# ---- finance ----------------------------------------------------------------

def receivables_by_contractor(spark, data_dir):
    return finance.receivables_by_contractor(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "payments"))


def payables_by_supplier(spark, data_dir):
    return finance.payables_by_supplier(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "payments"))


def customer_account_statement(spark, data_dir):
    return finance.customer_account_statement(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "payments"))


def purchase_invoice_match(spark, data_dir):
    return finance.purchase_invoice_match(*[_t(spark, data_dir, n) for n in ("purchase_orders", "components", "invoices", "payments")])


def production_bottlenecks(spark, data_dir):
    return production.production_bottlenecks(_t(spark, data_dir, "production_orders"))


def allocate_production_to_orders(spark, data_dir):
    return allocation.allocate_production_to_orders(_t(spark, data_dir, "production_orders"), _t(spark, data_dir, "sales_orders"))


def duplicate_payments(spark, data_dir):
    return finance.duplicate_payments(_t(spark, data_dir, "payments"), _t(spark, data_dir, "invoices"))


def unbilled_sales_orders(spark, data_dir):
    return finance.unbilled_sales_orders(_t(spark, data_dir, "sales_orders"), _t(spark, data_dir, "invoices"))


def order_to_cash_days(spark, data_dir):
    return finance.order_to_cash_days(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "sales_orders"),
                                      _t(spark, data_dir, "payments"))


def days_sales_outstanding(spark, data_dir):
    return finance.days_sales_outstanding(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "payments"))


def invoice_aging(spark, data_dir):
    return finance.invoice_aging(_t(spark, data_dir, "invoices"))


# ---- attendance, delivery, purchasing ---------------------------------------

def attendance_dedup(spark, data_dir):
    return attendance.attendance_dedup(_t(spark, data_dir, "employee_attendance"))


def attendance_absence_spells(spark, data_dir):
    return attendance.attendance_absence_spells(_t(spark, data_dir, "employee_attendance"))


def attendance_conflicts(spark, data_dir):
    return attendance.attendance_conflicts(_t(spark, data_dir, "employee_attendance"))


def purchase_spend_by_category_month(spark, data_dir):
    return insights.purchase_spend_by_category_month(_t(spark, data_dir, "purchase_orders"),
                                                     _t(spark, data_dir, "components"))


def employee_order_load(spark, data_dir):
    return insights.employee_order_load(_t(spark, data_dir, "sales_orders"), _t(spark, data_dir, "purchase_orders"),
                                        _t(spark, data_dir, "employees"))


def customer_cohort_retention(spark, data_dir):
    return insights.customer_cohort_retention(_t(spark, data_dir, "sales_orders"))


def on_time_delivery_by_contractor_month(spark, data_dir):
    return insights.on_time_delivery_by_contractor_month(_t(spark, data_dir, "sales_orders"))


def supplier_lead_time_percentiles(spark, data_dir):
    return insights.supplier_lead_time_percentiles(_t(spark, data_dir, "purchase_orders"),
                                                   _t(spark, data_dir, "components"))


# ---- top-k reports ----------------------------------------------------------

def _unstored_mart(spark, data_dir, name):
    _, models = jobs.MART_BUILDERS[name]
    return jobs.build_mart(_raw(spark, data_dir, *{STAGING_MODELS[m][1] for m in models}), name)


def top_contractors(spark, data_dir, k: int = 1):
    return insights.top_contractors(marts.revenue_by_contractor(
        _stg(spark, data_dir, "stg_sales_orders"), _stg(spark, data_dir, "stg_contractors")), k)


def top_products(spark, data_dir, k: int = 1):
    return insights.top_products(_unstored_mart(spark, data_dir, "mart_sales_summary"), k)


def top_research_spend(spark, data_dir, k: int = 1):
    return insights.top_research_spend(_unstored_mart(spark, data_dir, "mart_research_overview"), k)


def top_suppliers(spark, data_dir, k: int = 1):
    return insights.top_suppliers(marts.supplier_volumes(
        *[_stg(spark, data_dir, m) for m in ("stg_purchase_orders", "stg_components", "stg_suppliers")]), k)


# ---- approximate aggregates -------------------------------------------------

def approx_distinct_contractors_by_product_month(spark, data_dir):
    return approx.approx_distinct_contractors_by_product_month(_t(spark, data_dir, "sales_orders"))


def approx_order_value_quantiles(spark, data_dir):
    return approx.approx_order_value_quantiles(_t(spark, data_dir, "sales_orders"))


def approx_heavy_contractors(spark, data_dir):
    return approx.approx_heavy_contractors(_t(spark, data_dir, "sales_orders"))


# ---- jobs, landing and exports ----------------------------------------------

def _sources(spark, data_dir, names):
    return {n: read_table(spark, data_dir, n) for n in names}


def snapshot_operational_tables(spark, data_dir):
    """Land the ten flat operational tables, read whole with declared types."""
    return jobs.land_tables(spark, _sources(spark, data_dir, list(schemas.OPERATIONAL_TABLES)))


def ingest_all(spark, data_dir):
    """Land all twelve sources (documents split in two) as raw tables."""
    return jobs.ingest_all(spark, _sources(spark, data_dir, list(schemas.SOURCE_TABLES)))


def refresh_staging(spark, data_dir, fail: bool = False):
    """Publish views over the source tables and report the quality checks."""
    models = {c.model for c in quality.DEFAULT_CHECKS} | {c.parent for c in quality.DEFAULT_CHECKS if c.parent}
    return jobs.refresh_staging(spark, _sources(spark, data_dir, sorted(models)), fail=fail)


def refresh_marts(spark, data_dir):
    """Rebuild and store every mart the source tables carry; report rows per mart."""
    return jobs.refresh_marts(spark, _sources(spark, data_dir, list(schemas.SOURCE_TABLES)))


def quarantine_invalid_rows(spark, data_dir):
    """Split the checked tables into accepted and quarantined rows; report both counts per table."""
    checks = quality.DEFAULT_CHECKS + quality.PRODUCTION_ORDER_CHECKS
    return jobs.quarantine_invalid_rows(spark, _sources(spark, data_dir, sorted({c.model for c in checks} | {"departments"})))


def export_attendance_csv(spark, data_dir):
    """Write attendance as CSV under the warehouse and return the folder read back."""
    out = f"{warehouse_dir(spark)}/exports/employee_attendance_csv"
    files.write_csv(_t(spark, data_dir, "employee_attendance"), out)
    return files.read_object_csv(spark, out, schemas.EMPLOYEE_ATTENDANCE)


def export_negotiation_documents(spark, data_dir):
    """Write negotiation documents as JSON lines under the warehouse and read them back."""
    out = f"{warehouse_dir(spark)}/exports/negotiation_documents"
    files.write_json_documents(_t(spark, data_dir, "negotiations"), out)
    return files.read_json_documents(spark, out, schemas.NEGOTIATIONS)


# ---- streaming --------------------------------------------------------------

def _stream_target(spark, job: str, source: str) -> str:
    return f"{warehouse_dir(spark)}/streams.db/{job}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def stream_attendance_monthly(spark, data_dir):
    """Stream the attendance table's files through the monthly department totals."""
    return streams.stream_attendance_monthly(
        spark, data_dir, _t(spark, data_dir, "employees"),
        _stream_target(spark, "attendance_monthly", data_dir), fmt="parquet", glob="employee_attendance.parquet")


def stream_payments_cash_flow(spark, data_dir):
    """Stream the payments table's files through the monthly cash-flow totals."""
    return streams.stream_payments_cash_flow(
        spark, data_dir, _t(spark, data_dir, "invoices"),
        _stream_target(spark, "payments_cash_flow", data_dir), fmt="parquet", glob="payments.parquet")


def stream_negotiation_upsert(spark, data_dir):
    """Stream the negotiation documents into the current-document table."""
    return streams.stream_negotiation_upsert(
        spark, data_dir, _stream_target(spark, "negotiation_upsert", data_dir), fmt="parquet",
        glob="negotiations.parquet")


# ---- predictive reports -----------------------------------------------------

def late_delivery_model(spark, data_dir):
    return learning.late_delivery_model(_t(spark, data_dir, "sales_orders"), _t(spark, data_dir, "contractors"),
                                        _t(spark, data_dir, "products"))


def negotiation_outcome_model(spark, data_dir):
    return learning.negotiation_outcome_model(_t(spark, data_dir, "negotiations"))


def monthly_revenue_forecast(spark, data_dir):
    return learning.monthly_revenue_forecast(_t(spark, data_dir, "sales_orders"))
