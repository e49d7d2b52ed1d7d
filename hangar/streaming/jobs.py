"""Streaming jobs: attendance totals, cash flow and the current-document table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hangar import schemas
from hangar.functions import iso_date, month_start
from hangar.operators.negotiations import negotiation_latest_versions
from hangar.sources.files import CSV_OPTIONS
from hangar.sources.tables import checkpoint_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stream_location(spark: SparkSession, job: str, source: str, target: str) -> str:
    """A checkpoint folder for ``job`` from ``source`` to ``target``, under the shared checkpoint dir.

    Source and target are part of the name, so a job over another source, or
    writing another table, never resumes from the wrong progress and state.
    Folders are numbered by generation: while the target exists the latest
    generation is resumed; when the target is gone, its old progress would
    skip files already consumed, so a new generation starts from the
    beginning (old folders are left in place).
    """
    tag = hashlib.sha1(f"{source}\n{target}".encode()).hexdigest()[:16]
    base = f"{checkpoint_dir(spark)}/streams"
    prefix = f"{job}-{tag}-g"
    fs, bpath = _fs(spark, base)
    generations = [0]
    if fs.exists(bpath):
        for st in fs.listStatus(bpath):
            name = st.getPath().getName()
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                generations.append(int(name[len(prefix):]))
    latest = max(generations)
    tfs, tpath = _fs(spark, target)
    target_exists = tfs.exists(tpath)
    generation = latest if (target_exists and latest > 0) else latest + 1
    return f"{base}/{prefix}{generation}"


def read_file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from files arriving in ``path``, read with a declared schema."""
    if glob and "*" not in glob:
        fs, table = _fs(spark, f"{path}/{glob}")
        if fs.isDirectory(table):  # a table stored as a folder of part files
            path, glob = f"{path}/{glob}", None
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _overwrite_sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _target(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The stored result; an empty one when the source held no rows, so that no batch ever ran."""
    fs, path = _fs(spark, target)
    if not fs.exists(path):
        spark.createDataFrame([], schema).write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def _use_rocksdb(spark: SparkSession) -> None:
    # Large de-duplication state lives on local disk in RocksDB instead of the
    # executor heap; the provider is fixed in the checkpoint at first start.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def attendance_monthly_totals(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly totals per department over distinct attendance rows (batch or stream)."""
    emp = employees.select(F.col("employee_id").alias("_eid"), "department_id")
    distinct_rows = rows.dropDuplicates()
    return (
        distinct_rows.join(emp, distinct_rows.employee_id == emp._eid, "left")
        .groupBy("department_id", month_start(iso_date("date")).alias("attendance_month"))
        .agg(
            F.count(F.lit(1)).alias("attendance_rows"),
            F.count_if(F.col("status") == "present").cast("long").alias("present_days"),
            F.sum(F.col("hours_worked").cast("decimal(38,10)")).cast("double").alias("total_hours"),
        )
    )


def stream_attendance_monthly(spark: SparkSession, source: str, employees: DataFrame, target: str,
                              fmt: str = "csv", glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Ingest attendance files as a stream and keep monthly department totals current.

    Exact repeats are dropped across the whole stream (state: every distinct
    row, kept in RocksDB).  The aggregate is small (departments x months), so
    each micro-batch rewrites it whole in ``target``; a replayed batch writes
    the same table.  Runs until the files present are consumed, then returns
    the target table.
    """
    _use_rocksdb(spark)
    rows = read_file_stream(spark, source, schemas.EMPLOYEE_ATTENDANCE, fmt, glob, max_files_per_trigger)
    totals = attendance_monthly_totals(rows, employees)
    q = (totals.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(target))
         .option("checkpointLocation", checkpoint or stream_location(spark, "attendance_monthly", source, target))
         .trigger(availableNow=True).start())
    _run(q)
    return _target(spark, target, totals.schema)


def cash_flow_totals(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payments per invoice source type, month and method (batch or stream)."""
    inv = invoices.select(F.col("invoice_id").alias("_iid"), "source_type")
    return (
        payments.join(inv, payments.invoice_id == inv._iid, "left")
        .groupBy("source_type", month_start("payment_date").alias("payment_month"), "method")
        .agg(F.count(F.lit(1)).alias("total_payments"),
             F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
    )


def stream_payments_cash_flow(spark: SparkSession, source: str, invoices: DataFrame, target: str,
                              fmt: str = "parquet", glob: str | None = None,
                              max_files_per_trigger: int | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Keep monthly cash received per source type and method current as payments arrive.

    A complete-mode aggregate: a late payment for an earlier month updates
    that month, and each micro-batch rewrites the (small) result whole.
    Every micro-batch joins the static ``invoices``: when that table is too
    large to broadcast, pass the raw table landed bucketed on ``invoice_id``
    (``land_tables(..., co_located=CO_LOCATED)``) so each batch shuffles only
    its own payments instead of the whole invoice table.
    """
    payments = read_file_stream(spark, source, schemas.PAYMENTS, fmt, glob, max_files_per_trigger)
    totals = cash_flow_totals(payments, invoices)
    q = (totals.writeStream.outputMode("complete")
         .foreachBatch(_overwrite_sink(target))
         .option("checkpointLocation", checkpoint or stream_location(spark, "payments_cash_flow", source, target))
         .trigger(availableNow=True).start())
    _run(q)
    return _target(spark, target, totals.schema)


def _generations(spark: SparkSession, target: str) -> tuple[int, int]:
    """The latest complete generation of ``target`` and the latest begun; 0 if there is none."""
    fs, path = _fs(spark, target)
    begun = [int(st.getPath().getName().removeprefix("generation-")) for st in fs.listStatus(path)] if fs.exists(path) else []
    complete = [n for n in begun if fs.exists(_fs(spark, f"{target}/generation-{n}/whole/_SUCCESS")[1])]
    return max(complete, default=0), max(begun, default=0)


def _stored(spark: SparkSession, target: str, generation: int) -> DataFrame:
    folders = [f"{target}/generation-{generation}/{part}" for part in ("whole", "added")]
    found = [f for f in folders if _fs(spark, f)[0].exists(_fs(spark, f)[1])]
    return spark.read.schema(schemas.NEGOTIATIONS).parquet(*found) if found else spark.createDataFrame([], schemas.NEGOTIATIONS)


def current_documents(spark: SparkSession, target: str) -> DataFrame:
    """One current document per negotiation, from all that was appended to ``target``."""
    return negotiation_latest_versions(_stored(spark, target, _generations(spark, target)[0]))


def compact_documents(spark: SparkSession, target: str) -> None:
    """Write the current documents to a new generation, which readers use once it is complete.

    Nothing else may append meanwhile. A stop leaves the generation before as it is; that one stays in place.
    """
    generation = _generations(spark, target)[1] + 1
    current_documents(spark, target).write.parquet(f"{target}/generation-{generation}/whole")


def upsert_documents(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's current documents to ``target``; replaying a batch leaves the same result.

    Only the batch's own rows are written. Once what was appended outweighs the documents of the last
    compaction, all are compacted, so that rewriting costs no more than appending did.
    """
    generation = _generations(spark, target)[0]
    if not generation:
        compact_documents(spark, target)
        generation = _generations(spark, target)[0]
    folder = f"{target}/generation-{generation}"
    negotiation_latest_versions(batch).write.mode("append").parquet(f"{folder}/added")
    size = {part: _fs(spark, folder)[0].getContentSummary(_fs(spark, f"{folder}/{part}")[1]).getLength() for part in ("whole", "added")}
    if size["added"] > max(size["whole"], COMPACT_BYTES):
        compact_documents(spark, target)


#: Appended documents below this size are left as they are.
COMPACT_BYTES = 64 << 20


def stream_negotiation_upsert(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                              glob: str | None = None, max_files_per_trigger: int | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Upsert streamed negotiation documents into a table keyed by ``negotiation_id``.

    A stored document is replaced only by one with a later ``last_update``, or
    the same date and a longer ``rounds`` array, so the final table does not
    depend on arrival order or batch split.
    """
    checkpoint_dir(spark)
    if fmt == "json":
        docs = spark.readStream.schema(schemas.NEGOTIATIONS).json(source)
    else:
        docs = read_file_stream(spark, source, schemas.NEGOTIATIONS, fmt, glob, max_files_per_trigger)
    q = (docs.writeStream.foreachBatch(lambda b, i: upsert_documents(spark, b, target))
         .option("checkpointLocation", checkpoint or stream_location(spark, "negotiation_upsert", source, target))
         .trigger(availableNow=True).start())
    _run(q)
    return current_documents(spark, target)


STREAM_ATTENDANCE_MONTHLY_SQL = """
with d as (select distinct * from employee_attendance)
select e.department_id, cast(date_trunc('month', try_cast(d.date as date)) as date) as attendance_month,
       count(*) as attendance_rows, count(*) filter (where d.status = 'present') as present_days,
       sum(d.hours_worked) as total_hours
from d left join employees e on d.employee_id = e.employee_id
group by 1, 2
"""

STREAM_PAYMENTS_CASH_FLOW_SQL = """
select i.source_type, cast(date_trunc('month', p.payment_date) as date) as payment_month, p.method,
       count(*) as total_payments, cast(sum(p.amount) as decimal(38,2)) as total_amount
from payments p left join invoices i on p.invoice_id = i.invoice_id
group by 1, 2, 3
"""
