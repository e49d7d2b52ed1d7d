"""Data-quality checks: each returns its violations, and passes when it returns none.

The report functions run many checks in one Spark job: only the tested columns
are read, and all checks on the values of one table share a pass over it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar import schemas


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


CHECK_UNIQUE_SQL = """
select negotiation_id, count(*) as occurrences from negotiations
where negotiation_id is not null group by 1 having count(*) > 1
"""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows in which ``column`` is NULL, unchanged."""
    return df.filter(F.col(column).isNull())


CHECK_NOT_NULL_SQL = """
select * from sales_orders where product_id is null
"""


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (compared exactly), with counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


CHECK_ACCEPTED_VALUES_SQL = """
select status, count(*) as occurrences from sales_orders
where status is not null and status not in ('draft', 'active', 'fulfilled', 'terminated')
group by 1
"""


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``.

    A left anti join returns each child row at most once, however often the
    parent repeats a key.
    """
    keys = parent.select(F.col(field_name).alias("_parent_key"))
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


CHECK_RELATIONSHIPS_SQL = """
select * from sales_orders o
where o.product_id is not null and not exists (select 1 from products p where p.product_id = o.product_id)
"""


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is unique, not_null, accepted_values or relationships."""

    model: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default_factory=tuple)
    parent: str | None = None
    parent_column: str | None = None


def _both(model: str, column: str) -> list[Check]:
    return [Check(model, column, "unique"), Check(model, column, "not_null")]


# The declared checks on the landed tables, in report order.
DEFAULT_CHECKS: list[Check] = [
    *_both("products", "product_id"),
    *_both("products", "product_code"),
    *_both("employees", "employee_id"),
    Check("employees", "department_id", "not_null"),
    Check("employees", "department_id", "relationships", parent="departments", parent_column="department_id"),
    *_both("sales_orders", "order_id"),
    Check("sales_orders", "product_id", "not_null"),
    Check("sales_orders", "status", "accepted_values", tuple(schemas.SALES_ORDER_STATUSES)),
    Check("sales_orders", "currency", "accepted_values", tuple(schemas.SALES_ORDER_CURRENCIES)),
    Check("sales_orders", "product_id", "relationships", parent="products", parent_column="product_id"),
    *_both("invoices", "invoice_id"),
    Check("invoices", "source_type", "accepted_values", tuple(schemas.INVOICE_SOURCE_TYPES)),
    Check("invoices", "status", "accepted_values", tuple(schemas.INVOICE_STATUSES)),
    *_both("negotiations", "negotiation_id"),
    Check("negotiations", "final_outcome", "accepted_values", tuple(schemas.NEGOTIATION_OUTCOMES)),
    *_both("purchase_orders", "order_id"),
    Check("purchase_orders", "status", "accepted_values", tuple(schemas.PURCHASE_ORDER_STATUSES)),
    *_both("suppliers", "supplier_id"),
]

# Added when production orders are landed too.
PRODUCTION_ORDER_CHECKS: list[Check] = [
    *_both("production_orders", "prod_order_id"),
    Check("production_orders", "status", "accepted_values", tuple(schemas.PRODUCTION_ORDER_STATUSES)),
]

REPORT_COLUMNS = ["model", "column_name", "check", "failures", "passed"]


def _row(check: Check, failures) -> list:
    return [
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check"),
        failures.cast("long").alias("failures"),
    ]


def _single_pass(df: DataFrame, checks: dict[int, Check]) -> DataFrame:
    """What one read of a table tells its numbered checks, as (check, value) pairs.

    A unique check gets all non-NULL values, an accepted-values check those outside its list, and a
    not-null check an empty text per NULL. Values are compared as text, which keeps equality exact.
    """
    pairs = []
    for i, c in checks.items():
        col = F.col(c.column)
        if c.kind == "not_null":
            value = F.when(col.isNull(), F.lit(""))
        elif c.kind == "accepted_values":
            value = F.when(~col.isin(list(c.values)), col.cast("string"))
        else:
            value = col.cast("string")
        pairs.append(F.struct(F.lit(i).alias("_chk"), value.alias("_v")))
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p._chk", "_p._v").filter(F.col("_v").isNotNull())


def _value_failures(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failures of all checks that need one table only, in one aggregation that reads each table once.

    The tables' (check, value) pairs are counted per distinct pair. A pair is a failure, except
    for a unique check's value that occurs once; for not-null checks its rows are the failures.
    """
    numbered = dict(enumerate(checks))
    stacked = reduce(DataFrame.unionByName, [
        _single_pass(tables[model], {i: c for i, c in numbered.items() if c.model == model})
        for model in dict.fromkeys(c.model for c in checks)])
    uniques = [i for i, c in numbered.items() if c.kind == "unique"]
    failed = (stacked.groupBy("_chk", "_v").agg(F.count(F.lit(1)).alias("_n"))
              .filter(~F.col("_chk").isin(uniques) | (F.col("_n") > 1)))
    totals = [F.sum(F.when(F.col("_chk") == i, F.col("_n") if c.kind == "not_null" else F.lit(1))).alias(f"_f{i}")
              for i, c in numbered.items()]
    rows = F.array(*[F.struct(*_row(c, F.coalesce(F.col(f"_f{i}"), F.lit(0)))) for i, c in numbered.items()])
    return failed.agg(*totals).select(F.inline(rows))


def run_checks(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Run declared checks and report (model, column_name, check, failures, passed).

    failures: unique, distinct non-NULL values occurring more than once;
    not_null, NULL rows; accepted_values, distinct non-NULL values outside the
    list; relationships, rows whose non-NULL key has no parent.  All but the
    relationships share one pass per table and one aggregation.  Without ``checks``
    the declared ones run, those on production orders only when that table is given.
    """
    if checks is None:
        checks = DEFAULT_CHECKS + (PRODUCTION_ORDER_CHECKS if "production_orders" in tables else [])
    parts: list[DataFrame] = []
    on_values = [c for c in checks if c.kind != "relationships"]
    if on_values:
        parts.append(_value_failures(tables, on_values))
    for c in checks:
        if c.kind == "relationships":
            orphans = check_relationships(tables[c.model].select(c.column), c.column,
                                          tables[c.parent], c.parent_column)
            parts.append(orphans.agg(*_row(c, F.count(F.lit(1)))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


def mark_broken_checks(tables: dict[str, DataFrame], model: str, checks: list[Check]) -> DataFrame:
    """Every row of ``model`` with ``broken_checks``: the checks that it breaks itself, as ``column.check``.

    A value that several rows share breaks ``unique`` in all of them. Repeated values and parent keys are
    reduced to one row each before they are joined, so no row is lost or doubled.
    """
    df, broken = tables[model], []
    names = df.columns
    for i, c in enumerate(c for c in checks if c.model == model):
        value, key = F.col(c.column), f"_key{i}"
        if c.kind == "not_null":
            fails = value.isNull()
        elif c.kind == "accepted_values":
            fails = value.isNotNull() & ~value.isin(list(c.values))
        elif c.kind == "unique":
            df = df.join(check_unique(tables[model], c.column).select(value.alias(key)), value == F.col(key), "left")
            fails = F.col(key).isNotNull()
        else:
            parents = tables[c.parent].select(F.col(c.parent_column).alias(key)).filter(F.col(key).isNotNull()).distinct()
            df = df.join(parents, value == F.col(key), "left")
            fails = value.isNotNull() & F.col(key).isNull()
        broken.append(F.when(fails, f"{c.column}.{c.kind}"))
    return df.select(*names, F.array_compact(F.array(*broken)).alias("broken_checks"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The declared checks over the landed tables: one row per check."""
    return run_checks(tables)


def _sql_check(c: Check) -> str:
    head = f"select '{c.model}' as model, '{c.column}' as column_name, '{c.kind}' as \"check\", "
    if c.kind == "unique":
        return (head + f"(select count(*) from (select {c.column} from {c.model} where {c.column} is not null "
                f"group by 1 having count(*) > 1)) as failures")
    if c.kind == "not_null":
        return head + f"(select count(*) from {c.model} where {c.column} is null) as failures"
    if c.kind == "accepted_values":
        allowed = ", ".join(f"'{v}'" for v in c.values)
        return (head + f"(select count(distinct {c.column}) from {c.model} where {c.column} is not null "
                f"and {c.column} not in ({allowed})) as failures")
    return (head + f"(select count(*) from {c.model} ch where ch.{c.column} is not null and not exists "
            f"(select 1 from {c.parent} pa where pa.{c.parent_column} = ch.{c.column})) as failures")


QUALITY_REPORT_SQL = (
    "select *, failures = 0 as passed from (\n"
    + "\nunion all\n".join(_sql_check(c) for c in DEFAULT_CHECKS)
    + "\n)"
)


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows and rows with NULLs included."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDITED_TABLES = [
    "departments", "employees", "contractors", "products", "sales_orders", "suppliers", "components",
    "purchase_orders", "invoices", "payments", "negotiations", "employee_attendance",
]

ROW_COUNT_AUDIT_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, count(*) as rows from {t}" for t in AUDITED_TABLES
)

# References between tables: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("sales_orders", "contractor_id", "contractors", "contractor_id"),
    ("sales_orders", "product_id", "products", "product_id"),
    ("sales_orders", "responsible", "employees", "employee_id"),
    ("purchase_orders", "responsible", "employees", "employee_id"),
    ("departments", "head", "employees", "employee_id"),
    ("employee_attendance", "employee_id", "employees", "employee_id"),
    ("purchase_orders", "component_id", "components", "component_id"),
    ("components", "supplier_id", "suppliers", "supplier_id"),
    ("invoices", "supplier_id", "suppliers", "supplier_id"),
    ("invoices", "client_id", "contractors", "contractor_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("negotiations", "linked_order_id", "sales_orders", "order_id"),
]


def orphan_reference_report(tables: dict[str, DataFrame],
                            references: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """For every reference, child rows with a non-NULL key that no parent has, and NULL rows.

    Each child table is read once: its reference columns are stacked as
    (reference, value) pairs and counted per distinct pair.  Each parent
    table is read once for its distinct keys, tagged with every reference
    that points at it.  One left join of the two sides (one row per distinct
    value on each) and one aggregate give all the counts, so a hot key never
    multiplies rows.  A reference whose child table is empty still gets its
    row of zeros.
    """
    refs = references or REFERENCES
    spark = next(iter(tables.values())).sparkSession
    counted = []
    for child in dict.fromkeys(r[0] for r in refs):
        pairs = [F.struct(F.lit(i).alias("_ref"), F.col(col).cast("long").alias("_v"))
                 for i, (c, col, _, _) in enumerate(refs) if c == child]
        stacked = tables[child].select(F.explode(F.array(*pairs)).alias("_p")).select("_p._ref", "_p._v")
        counted.append(stacked.groupBy("_ref", "_v").agg(F.count(F.lit(1)).alias("_n")))
    # A zero row per reference, so that every reference appears in the report.
    counted.append(spark.range(len(refs)).select(F.col("id").cast("int").alias("_ref"),
                                                 F.lit(None).cast("long").alias("_v"), F.lit(0).cast("long").alias("_n")))
    keys = []
    for parent, pcol in dict.fromkeys((r[2], r[3]) for r in refs):
        ids = [F.lit(i) for i, r in enumerate(refs) if (r[2], r[3]) == (parent, pcol)]
        distinct_keys = tables[parent].select(F.col(pcol).cast("long").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        keys.append(distinct_keys.select(F.explode(F.array(*ids)).alias("_kref"), "_k"))
    values, parents = counted[0], keys[0]
    for c in counted[1:]:
        values = values.unionByName(c)
    for k in keys[1:]:
        parents = parents.unionByName(k)
    matched = values.join(parents, (F.col("_ref") == F.col("_kref")) & (F.col("_v") == F.col("_k")), "left")
    orphan = F.col("_v").isNotNull() & F.col("_k").isNull()
    totals = matched.groupBy("_ref").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
    )
    child_names = F.array(*[F.lit(f"{c}.{col}") for c, col, _, _ in refs])
    parent_names = F.array(*[F.lit(f"{p}.{pcol}") for _, _, p, pcol in refs])
    return totals.select(
        F.element_at(child_names, F.col("_ref") + 1).alias("child"),
        F.element_at(parent_names, F.col("_ref") + 1).alias("parent"),
        "orphan_rows",
        "null_rows",
    )


ORPHAN_REFERENCE_REPORT_SQL = "\nunion all\n".join(
    f"select '{c}.{cc}' as child, '{p}.{pc}' as parent, "
    f"count(*) filter (where ch.{cc} is not null and not exists "
    f"(select 1 from {p} pa where pa.{pc} = ch.{cc})) as orphan_rows, "
    f"count(*) filter (where ch.{cc} is null) as null_rows from {c} ch"
    for c, cc, p, pc in REFERENCES
)
