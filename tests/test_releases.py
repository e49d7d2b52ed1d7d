"""Tables are replaced without a gap, stopped builds go on, and invalid rows are set apart."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hangar import schemas
from hangar.operators.quality import DEFAULT_CHECKS, PRODUCTION_ORDER_CHECKS
from hangar.plans import jobs
from hangar.sources import jdbc
from hangar.sources.releases import released_tables
from hangar.sources.tables import earlier_versions, read_table, replace_table

FLAT = [*schemas.OPERATIONAL_TABLES, "production_orders", "budgets", "research_projects", "milestones"]


def _failing(df):
    """Rows that can't be read, to stop a write halfway."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("stopped")).cast(df.schema[0].dataType))


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return {n: read_table(spark, f"{data_root}/sf0.001", n) for n in [*FLAT, "negotiations", "employee_attendance"]}


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark):
    replace_table(spark.range(5), "t", database="swap")
    reader = spark.table("swap.t")
    with pytest.raises(Exception, match="stopped"):
        replace_table(_failing(spark.range(9)), "t", database="swap")
    assert spark.table("swap.t").count() == 5
    assert replace_table(spark.range(7).select("id", F.lit("x").alias("more")), "t", database="swap") == 7
    assert reader.count() == 5 and spark.table("swap.t").columns == ["id", "more"]
    assert len(earlier_versions(spark, "t", "swap")) == 1


def test_build_goes_on_after_a_stop_at_each_layer(spark, sources, monkeypatch):
    whole = {tuple(r) for r in jobs.build_warehouse(spark, sources, "whole").collect()}
    assert Counter(layer for layer, _, _ in whole) == {"raw": 17, "check": 29, "mart": 10}
    before = {n: df.inputFiles() for n, df in released_tables(spark, "warehouse").items()}

    with pytest.raises(Exception, match="stopped"):
        jobs.build_warehouse(spark, sources | {"payments": _failing(sources["payments"])}, "again")
    landed = {t.name: spark.table(f"warehouse_again.{t.name}").inputFiles() for t in spark.catalog.listTables("warehouse_again")
              if not t.isTemporary}
    assert "payments" not in landed and "departments" in landed
    for step in ("run_checks", "build_mart"):
        with monkeypatch.context() as patched:
            def stop(*_):
                raise RuntimeError("stopped")

            patched.setattr(jobs, step, stop)
            with pytest.raises(RuntimeError):
                jobs.build_warehouse(spark, sources, "again")
        # Readers still find the release before.
        assert {n: df.inputFiles() for n, df in released_tables(spark, "warehouse").items()} == before
    assert {tuple(r) for r in jobs.build_warehouse(spark, sources, "again").collect()} == whole
    now = released_tables(spark, "warehouse")
    assert all(now[n].inputFiles() == files for n, files in landed.items())
    assert now["payments"].count() == sources["payments"].count()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_quarantine_holds_the_rows_that_break_a_check(spark, data_root, dataset):
    checks = DEFAULT_CHECKS + PRODUCTION_ORDER_CHECKS
    tables = {n: read_table(spark, f"{data_root}/{dataset}", n) for n in {c.model for c in checks} | {"departments"}}
    counts = {r.table_name: r for r in jobs.quarantine_invalid_rows(spark, tables).collect()}
    assert len(counts) == 8
    values = {(n, c): [r[0] for r in tables[n].select(c).collect()]
              for n, c in {(c.model, c.column) for c in checks} | {("departments", "department_id"), ("products", "product_id")}}
    for name, r in counts.items():
        broken = [set() for _ in range(tables[name].count())]
        own = [c for c in checks if c.model == name]
        rows = tables[name].select(*{c.column for c in own}).collect()
        seen = {c: Counter(values[name, c]) for c in {c.column for c in own}}
        for row, found in zip(rows, broken):
            for c in own:
                v = row[c.column]
                if c.kind == "not_null" and v is None or v is not None and (
                        c.kind == "unique" and seen[c.column][v] > 1 or c.kind == "accepted_values" and v not in c.values
                        or c.kind == "relationships" and v not in values[c.parent, c.parent_column]):
                    found.add(f"{c.column}.{c.kind}")
        assert r.input_rows == len(rows) and r.accepted_rows == sum(not b for b in broken) == r.input_rows - r.quarantined_rows
        accepted, quarantined = spark.table(f"accepted.{name}"), spark.table(f"quarantine.{name}")
        assert accepted.columns == tables[name].columns
        both = accepted.unionAll(quarantined.drop("broken_checks"))
        assert both.exceptAll(tables[name]).count() == tables[name].exceptAll(both).count() == 0
        assert Counter(tuple(sorted(q[0])) for q in quarantined.select("broken_checks").collect()) == \
            Counter(tuple(sorted(b)) for b in broken if b)


def test_all_parts_of_all_tables_are_read_at_one_moment():
    assert jdbc.table_at("payments", "2026-01-01 00:00:00.5", "mariadb") == (
        "(select * from payments for system_time as of timestamp '2026-01-01 00:00:00.5') payments_then")
    source = jdbc.table_at("payments", "2026-01-01 00:00:00", "oracle")
    assert jdbc.key_bounds_query(source, "payment_id") == (
        "(select min(payment_id) as low, max(payment_id) as high from (select * from payments as of timestamp "
        "timestamp '2026-01-01 00:00:00') payments_then) key_bounds")
