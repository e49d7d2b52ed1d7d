"""Streams give the whole-table answer whatever the file split, and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from hangar.operators.negotiations import negotiation_latest_versions
from hangar.sources.tables import read_table
from hangar.streaming import jobs as streams


def _split(df, folder, parts, fmt="parquet"):
    """Write ``df`` as ``parts`` separate files, the way they would arrive."""
    chunks = df.withColumn("_c", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).cache()
    for i in range(parts):
        chunk = chunks.filter(F.col("_c") == i).drop("_c")
        if fmt == "csv":
            chunk.coalesce(1).write.options(header="true", quote='"', escape='"', nullValue="",
                                            ignoreLeadingWhiteSpace="false",
                                            ignoreTrailingWhiteSpace="false").csv(f"{folder}/staging{i}")
        else:
            chunk.coalesce(1).write.parquet(f"{folder}/staging{i}")
    return [f"{folder}/staging{i}" for i in range(parts)]


def _arrive(staged, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, d in enumerate(staged[:upto]):
        for f in os.listdir(d):
            if f.startswith("part-"):
                target = f"{source}/{i}-{f}"
                if not os.path.exists(target):
                    os.link(f"{d}/{f}", target)


def test_attendance_stream_dedups_across_files_and_restarts(spark, data_root, scratch):
    sf = f"{data_root}/odd"
    att = read_table(spark, sf, "employee_attendance")
    emp = read_table(spark, sf, "employees")
    # Re-sent copies of some rows arrive in a later file.
    resent = att.limit(50)
    staged = _split(att.unionByName(resent), f"{scratch}/in", 4, fmt="csv")
    source, target, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _arrive(staged, source, 2)
    streams.stream_attendance_monthly(spark, source, emp, target, fmt="csv", max_files_per_trigger=1, checkpoint=ckpt)
    _arrive(staged, source, 4)
    got = streams.stream_attendance_monthly(spark, source, emp, target, fmt="csv", max_files_per_trigger=1,
                                            checkpoint=ckpt)
    want = streams.attendance_monthly_totals(att, emp)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_payments_stream_updates_earlier_months(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    pay = read_table(spark, sf, "payments")
    inv = read_table(spark, sf, "invoices")
    staged = _split(pay, f"{scratch}/in", 3)
    source, target, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 2, 3):
        _arrive(staged, source, upto)
        got = streams.stream_payments_cash_flow(spark, source, inv, target, checkpoint=ckpt)
    want = streams.cash_flow_totals(pay, inv)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_negotiation_upsert_is_order_independent(spark, data_root, scratch):
    sf = f"{data_root}/odd"
    docs = read_table(spark, sf, "negotiations")
    staged = _split(docs, f"{scratch}/in", 3)
    want = negotiation_latest_versions(docs)
    for order, name in (([0, 1, 2], "a"), ([2, 1, 0], "b")):
        source, target, ckpt = f"{scratch}/src{name}", f"{scratch}/out{name}", f"{scratch}/ckpt{name}"
        ordered = [staged[i] for i in order]
        for upto in (1, 3):
            _arrive(ordered, source, upto)
            got = streams.stream_negotiation_upsert(spark, source, target, max_files_per_trigger=1,
                                                    checkpoint=ckpt)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_rebuilds_a_removed_target(spark, data_root, scratch):
    import shutil

    sf = f"{data_root}/sf0.001"
    inv = read_table(spark, sf, "invoices")
    want = streams.cash_flow_totals(read_table(spark, sf, "payments"), inv)
    target = f"{scratch}/cash"
    first = streams.stream_payments_cash_flow(spark, sf, inv, target, glob="payments.parquet")
    assert first.exceptAll(want).count() == 0
    # The target is dropped (made by this test) while the shared checkpoint stays.
    shutil.rmtree(target)
    again = streams.stream_payments_cash_flow(spark, sf, inv, target, glob="payments.parquet")
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_small_batches_write_only_their_own_documents(spark, data_root, scratch, monkeypatch):
    docs = read_table(spark, f"{data_root}/odd", "negotiations")
    want, target = negotiation_latest_versions(docs), f"{scratch}/current"
    streams.upsert_documents(spark, docs, target)
    files = set(streams._stored(spark, target, 1).inputFiles())
    streams.upsert_documents(spark, docs.limit(3), target)  # a replay, too
    added = set(streams._stored(spark, target, 1).inputFiles()) - files
    assert files < set(streams._stored(spark, target, 1).inputFiles()) and spark.read.parquet(*added).count() <= 3

    # A compaction that stops loses nothing, and the next one goes on past it.
    with monkeypatch.context() as patched:
        failing = want.withColumn("quantity", F.raise_error(F.lit("stopped")).cast("long"))
        patched.setattr(streams, "negotiation_latest_versions", lambda _: failing)
        with pytest.raises(Exception, match="stopped"):
            streams.compact_documents(spark, target)
    for generation in (1, 3):
        got = streams.current_documents(spark, target)
        assert streams._generations(spark, target)[0] == generation
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        if generation == 1:
            streams.compact_documents(spark, target)


def test_empty_sources_give_empty_tables(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    tables = {n: read_table(spark, sf, n) for n in ("employees", "invoices", "payments", "negotiations", "employee_attendance")}
    for name in ("payments", "negotiations", "employee_attendance"):
        tables[name].filter("1 = 0").write.parquet(f"{scratch}/{name}.parquet")
    got = [
        streams.stream_payments_cash_flow(spark, scratch, tables["invoices"], f"{scratch}/a", glob="payments.parquet"),
        streams.stream_negotiation_upsert(spark, scratch, f"{scratch}/b", glob="negotiations.parquet"),
        streams.stream_attendance_monthly(spark, scratch, tables["employees"], f"{scratch}/c", fmt="parquet", glob="employee_attendance.parquet")]
    assert [df.count() for df in got] == [0, 0, 0]


def test_cash_flow_batches_do_not_reshuffle_bucketed_invoices(spark, data_root, scratch):
    from hangar import schemas
    from hangar.plans import jobs

    sf = f"{data_root}/sf0.001"
    jobs.land_tables(spark, {"invoices": read_table(spark, sf, "invoices")}, database="stream_layout",
                     co_located=jobs.CO_LOCATED)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pays = streams.read_file_stream(spark, sf, schemas.PAYMENTS, glob="payments.parquet")
        q = (streams.cash_flow_totals(pays, spark.table("stream_layout.invoices")).writeStream
             .outputMode("complete").format("memory").queryName("cash_flow_layout")
             .option("checkpointLocation", f"{scratch}/ckpt").start())
        q.processAllAvailable()
        plan = q._jsq.explainInternal(False)
        q.stop()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    invoice_scan = [line for line in plan.splitlines() if "raw" not in line and "stream_layout_versions.invoices" in line]
    assert invoice_scan and "Bucketed: true" in invoice_scan[0]
    # Only the batch's payments are shuffled to the buckets; the invoice side is never exchanged.
    assert "hashpartitioning(invoice_id" in plan
    assert "hashpartitioning(_iid" not in plan
