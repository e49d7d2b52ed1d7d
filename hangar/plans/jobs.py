"""The three scheduled jobs (ingest, hourly staging build, daily mart build) and
their building blocks, callable from any scheduler.

Landing several tables runs their Spark jobs concurrently from a small thread
pool: each table is its own job, and the scheduler fills free executor slots
with tasks of whichever jobs are ready.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import schemas
from hangar.operators import marts
from hangar.operators.negotiations import negotiation_headers, negotiation_rounds
from hangar.operators.quality import DEFAULT_CHECKS, PRODUCTION_ORDER_CHECKS, Check, mark_broken_checks, run_checks
from hangar.plans.models import STAGING_MODELS, build_all_staging, build_staging
from hangar.sources.files import read_json_documents, read_object_csv
from hangar.sources.seeds import load_seeds
from hangar.sources.releases import add_tables, publish_release, released_tables
from hangar.sources.tables import point_view, publish_view, replace_table

COUNT_SCHEMA = "table_name string, rows bigint"


class QualityCheckFailed(RuntimeError):
    """Raised by ``refresh_staging`` after reporting when a check has failed."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"{len(failed)} data-quality check(s) failed: {', '.join(failed)}")
        self.report = report
        self.failed = failed


# Join keys for an optional bucketed landing: invoices and payments meet on
# invoice_id in the receivables, payables, duplicate-payment, order-to-cash,
# days-to-pay and cash-flow reports.  Bucketing removes those shuffles, but a
# bucketed scan cannot be split by adaptive skew handling: an invoice holding a
# large share of all payments would land in one bucket and one task.  It is
# therefore used only when asked for.
CO_LOCATED: dict[str, str] = {"invoices": "invoice_id", "payments": "invoice_id"}
BUCKET_BYTES = 512 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bucket_layout(tables: dict[str, DataFrame], co_located: dict[str, str]
                  ) -> dict[str, tuple[int, list[str]]]:
    """Bucket spec per table: one bucket count for all co-located tables, sized so a
    bucket of the largest holds about ``BUCKET_BYTES`` (a power of two, at least 8)."""
    present = {n: k for n, k in co_located.items() if n in tables}
    if not present:
        return {}
    largest = max(_estimated_bytes(tables[n]) for n in present)
    count = 8
    while count * BUCKET_BYTES < largest:
        count *= 2
    return {n: (count, [k]) for n, k in present.items()}


def _land_many(spark: SparkSession, tables: dict[str, DataFrame], database: str,
               parallelism: int = 4, layout: dict[str, tuple[int, list[str]]] | None = None
               ) -> list[tuple[str, int]]:
    items = list(tables.items())
    layout = layout or {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        counts = list(pool.map(
            lambda kv: replace_table(kv[1], kv[0], database=database, bucket_by=layout.get(kv[0])), items))
    return [(name, n) for (name, _), n in zip(items, counts)]


def split_documents(docs: DataFrame) -> dict[str, DataFrame]:
    """The two raw tables made from negotiation documents: headers and rounds."""
    return {"negotiations": negotiation_headers(docs), "negotiation_rounds": negotiation_rounds(docs)}


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "raw",
                co_located: dict[str, str] | None = None) -> DataFrame:
    """Replace each table whole and report (table_name, rows landed).

    ``co_located`` (table -> join key, e.g. ``CO_LOCATED``) stores those tables
    bucketed alike on their key, for shuffle-free joins when no key is hot.
    """
    layout = bucket_layout(tables, co_located) if co_located else {}
    return spark.createDataFrame(_land_many(spark, tables, database, layout=layout), COUNT_SCHEMA)


def ingest_all(spark: SparkSession, sources: dict[str, DataFrame], database: str = "raw",
               co_located: dict[str, str] | None = None) -> DataFrame:
    """Daily full reload: land every source as a raw table and report rows per table.

    ``sources`` holds the flat operational tables, ``negotiations`` (documents
    with ``rounds``) and ``employee_attendance``.  Documents are split into the
    ``negotiations`` and ``negotiation_rounds`` raw tables.  Nothing is cleaned
    or de-duplicated, and each table is replaced whole, so a rerun after a
    stop leaves the same tables.
    """
    tables: dict[str, DataFrame] = {}
    for name, df in sources.items():
        if name == "negotiations" and "rounds" in df.columns:
            tables.update(split_documents(df))
        else:
            tables[name] = df
    return land_tables(spark, tables, database, co_located)


def raw_tables(spark: SparkSession, database: str = "raw") -> dict[str, DataFrame]:
    """The landed raw tables of ``database`` by name."""
    return {t.name: spark.table(f"`{database}`.`{t.name}`") for t in spark.catalog.listTables(database)
            if not t.isTemporary}


def register_raw_views(raw: dict[str, DataFrame]) -> list[str]:
    """One all-columns view ``raw_<table>`` per landed table."""
    for name, df in raw.items():
        publish_view(df, f"raw_{name}")
    return [f"raw_{n}" for n in raw]


def refresh_staging(spark: SparkSession, raw: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    """Hourly build: publish raw and staging views, run the quality checks, report.

    Views are lazy, so publishing moves no data; only the checks run.  The
    report (one row per check) is small and is materialized once; when a
    check failed and ``fail`` is set, ``QualityCheckFailed`` is raised after
    reporting, carrying the report.
    """
    register_raw_views(raw)
    for model, df in build_all_staging(raw).items():
        publish_view(df, model)
    rows = run_checks(raw).collect()
    report = spark.createDataFrame(rows, "model string, column_name string, check string, failures bigint, passed boolean")
    failed = [f"{r['model']}.{r['column_name']}:{r['check']}" for r in rows if not r["passed"]]
    if fail and failed:
        raise QualityCheckFailed(report, failed)
    return report


def _mart_builders() -> dict[str, tuple[Callable[..., DataFrame], list[str]]]:
    """mart -> (builder, staging models it takes, in argument order)."""
    return {
        "mart_sales_summary": (marts.mart_sales_summary, ["stg_sales_orders", "stg_products"]),
        "mart_revenue_by_contractor": (marts.mart_revenue_by_contractor, ["stg_sales_orders", "stg_contractors"]),
        "mart_order_status_overview": (marts.mart_order_status_overview, ["stg_sales_orders", "stg_products"]),
        "mart_negotiation_analytics": (marts.mart_negotiation_analytics, ["stg_negotiations"]),
        "mart_supplier_scorecard": (marts.mart_supplier_scorecard,
                                    ["stg_purchase_orders", "stg_components", "stg_suppliers"]),
        "mart_payment_analytics": (marts.mart_payment_analytics, ["stg_payments", "stg_invoices"]),
        "mart_employee_attendance": (marts.mart_employee_attendance, ["stg_employee_attendance", "stg_employees"]),
        "mart_production_performance": (marts.mart_production_performance,
                                        ["stg_production_orders", "stg_products"]),
        "mart_production_stages_analysis": (marts.mart_production_stages_analysis,
                                            ["stg_production_stages", "stg_production_orders",
                                             "stg_production_lines"]),
        "mart_budget_utilization": (marts.mart_budget_utilization, ["stg_budgets", "stg_departments"]),
        "mart_research_overview": (marts.mart_research_overview,
                                   ["stg_research_projects", "stg_milestones", "stg_products"]),
    }


MART_BUILDERS = _mart_builders()


def build_mart(raw: dict[str, DataFrame], mart: str) -> DataFrame:
    """One mart, with its staging models built from the raw tables in the same plan."""
    builder, models = MART_BUILDERS[mart]
    return builder(*[build_staging(raw, m) for m in models])


def refresh_marts(spark: SparkSession, raw: dict[str, DataFrame], database: str = "marts",
                  seeds_folder: str | None = None) -> DataFrame:
    """Daily build: reload the seeds (when a folder is given), then rebuild, store and
    count every mart whose raw tables are present.

    Returns (mart, rows), rows being the count of the stored table.
    """
    if seeds_folder:
        load_seeds(spark, seeds_folder)

    available = {
        mart: build_mart(raw, mart)
        for mart, (_, models) in MART_BUILDERS.items()
        if all(STAGING_MODELS[m][1] in raw for m in models)
    }
    counts = _land_many(spark, available, database)
    return spark.createDataFrame(counts, "mart string, rows bigint")


def quarantine_invalid_rows(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Split each checked table into ``accepted.<table>`` and ``quarantine.<table>`` and count both.

    Quarantined rows carry ``broken_checks``, the names of all checks they break. The rows are written in
    one pass, to one stored table per source that is partitioned by the outcome; the two tables show its halves.
    Both are replaced whole, and as with ``replace_table`` readers see the old rows until the new ones are complete.

    Returns (table_name, input_rows, accepted_rows, quarantined_rows).
    """
    checks = checks or DEFAULT_CHECKS + PRODUCTION_ORDER_CHECKS

    def split(name: str) -> DataFrame:
        marked = mark_broken_checks(tables, name, checks).withColumn("_accepted", F.size("broken_checks") == 0)
        replace_table(marked, name, database="checked", partition_by=["_accepted"], count=False)
        version = spark.table(f"checked.`{name}`")
        columns = ", ".join(f"`{c}`" for c in tables[name].columns)
        point_view(spark, "accepted", name, f"SELECT {columns} FROM checked.`{name}` WHERE _accepted")
        point_view(spark, "quarantine", name, f"SELECT {columns}, broken_checks FROM checked.`{name}` WHERE NOT _accepted")
        return version.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("input_rows"),
                           F.count_if("_accepted").alias("accepted_rows"), F.count_if(~F.col("_accepted")).alias("quarantined_rows"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(split, dict.fromkeys(c.model for c in checks)))
    return reduce(DataFrame.unionByName, counts)


def raw_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables that ``sources`` give: each as it is, negotiation documents split into headers and rounds."""
    documents = sources["negotiations"]
    return {n: df for n, df in sources.items() if n != "negotiations"} | split_documents(documents)


def publish_raw_release(spark: SparkSession, sources: dict[str, DataFrame], name: str = "raw_data", run: str | None = None) -> dict[str, DataFrame]:
    """Land all sources as one release: readers of ``name`` find the earlier one until every table is complete.

    A run that was stopped goes on where it ended when it is started again under the same ``run``.
    """
    release = f"{name}_{run or uuid.uuid4().hex}"
    add_tables(spark, release, raw_sources(sources))
    publish_release(spark, name, release)
    return released_tables(spark, name)


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], run: str | None = None) -> DataFrame:
    """The full daily build: land every source, publish views, run all checks, rebuild all marts, report on each.

    Everything after landing reads only what was landed. All tables belong to one release of ``warehouse``, which
    readers (``releases.released_tables``) find once it is complete; failed checks are reported and don't stop it.
    ``run`` names the build, such as its date: started again after a stop, it keeps the tables that are
    complete and builds the others. Without a name every call builds anew.

    Returns (layer, name, rows): rows landed per raw table, failures per check, rows per mart.
    """
    release = f"warehouse_{run or uuid.uuid4().hex}"
    raw = add_tables(spark, release, raw_sources(sources))
    register_raw_views(raw)
    for model, df in build_all_staging(raw).items():
        publish_view(df, model)
    report = add_tables(spark, release, {"quality_checks": lambda: run_checks(raw)})["quality_checks"]
    built = {m: partial(build_mart, raw, m) for m, (_, models) in MART_BUILDERS.items() if all(STAGING_MODELS[m][1] in raw for m in models)}
    stored = add_tables(spark, release, built)
    publish_release(spark, "warehouse", release)
    checks = report.select(F.lit("check").alias("layer"), F.concat_ws(".", "model", "column_name", "check").alias("name"), F.col("failures").alias("rows"))
    counts = [df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"))
              for layer, tables in (("raw", raw), ("mart", stored)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, [*counts, checks])


def ingest_negotiation_documents(spark: SparkSession, path: str, arrays: str | None = None,
                                 database: str = "raw") -> DataFrame:
    """Read exported documents, split and land headers and rounds.

    ``path`` holds files with one document per line, ``arrays`` (if given) files with one JSON array each.

    Returns (table_name, rows): documents landed as ``negotiations`` and
    array elements landed as ``negotiation_rounds``; repeated documents are
    landed as they come.
    """
    docs = read_json_documents(spark, path, schemas.NEGOTIATIONS)
    if arrays:
        docs = docs.unionByName(read_json_documents(spark, arrays, schemas.NEGOTIATIONS, arrays=True))
    return land_tables(spark, split_documents(docs), database)


def ingest_attendance_file(spark: SparkSession, uri: str, database: str = "raw") -> DataFrame:
    """Read the attendance CSV with its declared schema and land it unchanged; return the landed table."""
    replace_table(read_object_csv(spark, uri, schemas.EMPLOYEE_ATTENDANCE), "employee_attendance", database=database,
                  count=False)
    return spark.table(f"`{database}`.employee_attendance")


def _count_sql(names: list[str]) -> str:
    return "\nunion all\n".join(f"select '{n}' as table_name, count(*) as rows from {n}" for n in names)


_FLAT = ["departments", "employees", "contractors", "products", "sales_orders", "suppliers", "components",
         "purchase_orders", "invoices", "payments"]
_ROUNDS_COUNT = "select 'negotiation_rounds' as table_name, cast(coalesce(sum(len(rounds)), 0) as bigint) as rows from negotiations"

SNAPSHOT_OPERATIONAL_TABLES_SQL = _count_sql(_FLAT)
INGEST_ALL_SQL = "\nunion all\n".join([_count_sql(_FLAT + ["negotiations", "employee_attendance"]), _ROUNDS_COUNT])
INGEST_NEGOTIATION_DOCUMENTS_SQL = "\nunion all\n".join([_count_sql(["negotiations"]), _ROUNDS_COUNT])


def _refresh_marts_sql() -> str:
    m = marts
    parts = {
        "mart_sales_summary": m.MART_SALES_SUMMARY_SQL,
        "mart_revenue_by_contractor": m.MART_REVENUE_BY_CONTRACTOR_SQL,
        "mart_order_status_overview": m.MART_ORDER_STATUS_OVERVIEW_SQL,
        "mart_negotiation_analytics": m.MART_NEGOTIATION_ANALYTICS_SQL,
        "mart_supplier_scorecard": m.MART_SUPPLIER_SCORECARD_SQL,
        "mart_payment_analytics": m.MART_PAYMENT_ANALYTICS_SQL,
        "mart_employee_attendance": m.MART_EMPLOYEE_ATTENDANCE_SQL,
    }
    return "\nunion all\n".join(f"select '{k}' as mart, count(*) as rows from ({v})" for k, v in parts.items())


REFRESH_MARTS_SQL = _refresh_marts_sql()
