"""Plan shape and job behaviour: pushdown, pruning, no Python in the hot path,
results independent of partitioning, and jobs that can simply be rerun."""

import pytest
from pyspark.sql import functions as F

from hangar.operators import marts, quality, staging
from hangar.plans import jobs, reports
from hangar.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = marts.mart_sales_summary(staging.stg_sales_orders(read_table(spark, d, "sales_orders")),
                                  staging.stg_products(read_table(spark, d, "products")))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,cancelled))]" in plan
    # Only the columns the mart needs are read from the orders table.
    assert ("ReadSchema: struct<quantity:bigint,total_price:decimal(18,2),order_date:date,status:string,"
            "product_id:bigint>") in plan


@pytest.mark.parametrize("name", ["mart_sales_summary", "mart_revenue_by_contractor", "mart_supplier_scorecard",
                                  "mart_payment_analytics", "mart_employee_attendance", "quality_report",
                                  "negotiation_latest_versions", "attendance_absence_spells"])
def test_no_python_evaluation_in_plans(spark, data_root, name):
    from hangar.plans.jobs import MART_BUILDERS, build_mart
    from hangar.plans.models import STAGING_MODELS

    d = f"{data_root}/sf0.001"
    if name in MART_BUILDERS:
        tables = {STAGING_MODELS[m][1] for m in MART_BUILDERS[name][1]}
        df = build_mart({t: read_table(spark, d, t) for t in tables}, name)
    else:
        df = getattr(reports, name)(spark, d)
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", ["mart_sales_summary", "mart_negotiation_analytics", "mart_employee_attendance",
                                  "mart_supplier_scorecard", "receivables_by_contractor", "negotiation_outcomes",
                                  "supplier_lead_time_percentiles"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    d = f"{data_root}/odd"
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            df = getattr(reports, name)(spark, d)
            results.append(sorted((tuple(r) for r in df.collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_jobs_rerun_give_the_same_tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = sorted((tuple(r) for r in reports.ingest_all(spark, d).collect()), key=repr)
    raw_orders = sorted((tuple(r) for r in spark.table("raw.sales_orders").collect()), key=repr)
    second = sorted((tuple(r) for r in reports.ingest_all(spark, d).collect()), key=repr)
    assert first == second and len(first) == 13
    assert raw_orders == sorted((tuple(r) for r in spark.table("raw.sales_orders").collect()), key=repr)
    marts_once = sorted((tuple(r) for r in reports.refresh_marts(spark, d).collect()), key=repr)
    summary = sorted((tuple(r) for r in spark.table("marts.mart_sales_summary").collect()), key=repr)
    assert marts_once == sorted((tuple(r) for r in reports.refresh_marts(spark, d).collect()), key=repr)
    assert summary == sorted((tuple(r) for r in spark.table("marts.mart_sales_summary").collect()), key=repr)
    assert len(marts_once) == 7


def test_staging_refresh_fails_after_reporting(spark, data_root):
    d = f"{data_root}/odd"
    with pytest.raises(jobs.QualityCheckFailed) as err:
        reports.refresh_staging(spark, d, fail=True)
    report = err.value.report
    assert report.count() == 26 and report.filter(~F.col("passed")).count() == len(err.value.failed)
    assert "stg_sales_orders" in [t.name for t in spark.catalog.listTables()]


def test_landed_invoices_and_payments_join_without_shuffle(spark, data_root):
    from hangar.operators import finance

    d = f"{data_root}/sf0.001"
    jobs.land_tables(spark, {n: read_table(spark, d, n) for n in ("invoices", "payments")}, database="colocated",
                     co_located=jobs.CO_LOCATED)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inv, pay = spark.table("colocated.invoices"), spark.table("colocated.payments")
        joined = inv.join(pay.withColumnRenamed("amount", "paid"), "invoice_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        dup = finance.duplicate_payments(pay, inv)
        assert dup.count() == finance.duplicate_payments(read_table(spark, d, "payments"),
                                                         read_table(spark, d, "invoices")).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_mart_job_loads_seeds_first(spark, data_root, scratch):
    import os

    os.makedirs(f"{scratch}/seeds")
    with open(f"{scratch}/seeds/seed_product_catalog.csv", "w") as fh:
        fh.write("product_code,product_name,product_class,product_type,max_range_km,max_speed_ms\n"
                 "K-1,Kite 1,cargo,uav,120,40\nK-2,Kite 2,relay,uav,300,55\n")
    with open(f"{scratch}/seeds/seed_component_categories.csv", "w") as fh:
        fh.write('category_name,description,category_group\nairframe,"Frames, wings and booms",mechanical\n')
    d = f"{data_root}/sf0.001"
    raw = {n: read_table(spark, d, n) for n in ("sales_orders", "products")}
    marts_built = {r.mart: r.rows for r in jobs.refresh_marts(spark, raw, seeds_folder=f"{scratch}/seeds").collect()}
    assert set(marts_built) == {"mart_sales_summary", "mart_order_status_overview"}
    assert spark.table("seeds.seed_product_catalog").count() == 2


def test_command_line_report(spark, data_root, scratch):
    from hangar.plans import run

    d = f"{data_root}/sf0.001"
    assert run.main(["report", "invoice_aging", "--data", d, "--out", f"{scratch}/aging"]) == 0
    written = spark.read.parquet(f"{scratch}/aging")
    assert written.count() == reports.invoice_aging(spark, d).count()


def test_command_line_ingest_from_several_places(spark, data_root, scratch):
    from hangar.plans import run
    from hangar.sources import files

    d = f"{data_root}/sf0.001"
    attendance = spark.read.parquet(f"{d}/employee_attendance.parquet")
    files.write_csv(attendance, f"{scratch}/attendance")
    assert run.main(["ingest", "--data", d, "--attendance", f"{scratch}/attendance",
                     "--tables", "budgets", "production_orders"]) == 0
    assert spark.table("raw.employee_attendance").count() == attendance.count()
    assert spark.table("raw.budgets").count() == spark.read.parquet(f"{d}/budgets.parquet").count()


def test_simple_checks_read_each_table_once(spark):
    orders = spark.createDataFrame([(1, "planned"), (1, "lost"), (None, "odd"), (2, None)],
                                   "prod_order_id long, status string")
    simple = [c for c in quality.PRODUCTION_ORDER_CHECKS if c.kind != "unique"]
    report = quality.run_checks({"production_orders": orders}, simple)
    assert {(r.column_name, r.failures) for r in report.collect()} == {("prod_order_id", 1), ("status", 2)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
    unique = quality.run_checks({"production_orders": orders}, quality.PRODUCTION_ORDER_CHECKS[:1]).first()
    assert unique.failures == 1 and not unique.passed


def test_all_checks_on_values_share_one_read_of_the_table(spark):
    rows = [(1, "planned"), (1, "lost"), (1, "lost"), (None, ""), (None, "odd"), (2, None), (2, "planned"), (3, "planned")]
    orders = spark.createDataFrame(rows, "prod_order_id long, status string")
    report = quality.run_checks({"production_orders": orders}, quality.PRODUCTION_ORDER_CHECKS)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
    # Unique and accepted values count distinct values, NULL being none of them; not_null counts rows.
    assert {(r.column_name, r.check, r.failures, r.passed) for r in report.collect()} == {
        ("prod_order_id", "unique", 2, False), ("prod_order_id", "not_null", 2, False), ("status", "accepted_values", 3, False)}
    empty = quality.run_checks({"production_orders": orders.limit(0)}, quality.PRODUCTION_ORDER_CHECKS).collect()
    assert [(r.failures, r.passed) for r in empty] == [(0, True)] * 3
