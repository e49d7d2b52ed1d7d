"""Which staging model is built from which raw table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hangar.operators import staging
from hangar.operators.negotiations import negotiation_rounds


def _rounds_model(docs: DataFrame) -> DataFrame:
    if "rounds" in docs.columns:
        docs = negotiation_rounds(docs)
    return staging.stg_negotiation_rounds(docs)


# staging model -> (builder, raw table it reads)
STAGING_MODELS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "stg_budgets": (staging.stg_budgets, "budgets"),
    "stg_components": (staging.stg_components, "components"),
    "stg_contractors": (staging.stg_contractors, "contractors"),
    "stg_departments": (staging.stg_departments, "departments"),
    "stg_employee_attendance": (staging.stg_employee_attendance, "employee_attendance"),
    "stg_employees": (staging.stg_employees, "employees"),
    "stg_invoices": (staging.stg_invoices, "invoices"),
    "stg_milestones": (staging.stg_milestones, "milestones"),
    "stg_negotiation_rounds": (_rounds_model, "negotiations"),
    "stg_negotiations": (staging.stg_negotiations, "negotiations"),
    "stg_payments": (staging.stg_payments, "payments"),
    "stg_production_lines": (staging.stg_production_lines, "production_lines"),
    "stg_production_orders": (staging.stg_production_orders, "production_orders"),
    "stg_production_stages": (staging.stg_production_stages, "production_stages"),
    "stg_products": (staging.stg_products, "products"),
    "stg_purchase_orders": (staging.stg_purchase_orders, "purchase_orders"),
    "stg_research_projects": (staging.stg_research_projects, "research_projects"),
    "stg_sales_orders": (staging.stg_sales_orders, "sales_orders"),
    "stg_suppliers": (staging.stg_suppliers, "suppliers"),
}


def _source(raw: dict[str, DataFrame], model: str, table: str) -> str:
    """Landed documents have their rounds in a table of their own."""
    return "negotiation_rounds" if model == "stg_negotiation_rounds" and "negotiation_rounds" in raw else table


def build_staging(raw: dict[str, DataFrame], model: str) -> DataFrame:
    """Build one staging model from a dict of raw tables."""
    builder, table = STAGING_MODELS[model]
    return builder(raw[_source(raw, model, table)])


def build_all_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every staging model whose raw table is present."""
    return {m: b(raw[_source(raw, m, t)]) for m, (b, t) in STAGING_MODELS.items() if t in raw}
