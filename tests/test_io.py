"""Readers and writers: round trips keep values, types, NULLs and text exactly."""

import json
import os

from pyspark.sql import functions as F

from hangar import schemas
from hangar.plans import jobs
from hangar.sources import files
from hangar.sources.jdbc import key_bounds_query, range_options
from hangar.sources.seeds import load_seeds
from hangar.sources.tables import read_table, replace_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    # Made-up attendance rows with awkward text: commas, quotes, padding, NA and empty strings.
    data = [(1, "2025-01-06", " present", "08:05", None, 8.0),
            (2, "2025-01-06", 'say "hi", then', "NA", "multi\nline", None),
            (None, None, "Present ", None, None, 0.0)]
    df = spark.createDataFrame(data, schemas.EMPLOYEE_ATTENDANCE)
    files.write_csv(df, f"{scratch}/att")
    back = files.read_object_csv(spark, f"{scratch}/att", schemas.EMPLOYEE_ATTENDANCE, multi_line=True)
    assert _same(df, back)
    row = back.filter(F.col("employee_id") == 1).first()
    assert row.check_in == "08:05" and row.check_out is None and row.status == " present"
    assert back.filter(F.col("employee_id") == 2).first().check_in == "NA"


def test_csv_empty_text_reads_back_as_null(spark, scratch):
    df = spark.createDataFrame([(1, "", None)], "employee_id long, date string, status string")
    files.write_csv(df, f"{scratch}/e")
    back = files.read_object_csv(spark, f"{scratch}/e", df.schema).first()
    assert back.date is None and back.status is None


def test_attendance_file_lands_unchanged(spark, data_root, scratch):
    att = read_table(spark, f"{data_root}/odd", "employee_attendance")
    files.write_csv(att.repartition(3), f"{scratch}/csv")
    landed = jobs.ingest_attendance_file(spark, f"{scratch}/csv", database="io_test")
    assert _same(att, landed)


def test_json_documents_both_layouts(spark, data_root, scratch):
    docs = read_table(spark, f"{data_root}/odd", "negotiations")
    files.write_json_documents(docs, f"{scratch}/docs/lines")
    rows = [json.loads(line) for f in sorted(os.listdir(f"{scratch}/docs/lines")) if f.startswith("part-")
            for line in open(f"{scratch}/docs/lines/{f}")]
    os.makedirs(f"{scratch}/docs/array")
    with open(f"{scratch}/docs/array/export.json", "w") as fh:
        json.dump(rows[:40], fh, indent=2)
    # A document missing some keys reads them as NULL.
    with open(f"{scratch}/docs/array/partial.json", "w") as fh:
        json.dump([{"negotiation_id": "NEG-X", "rounds": []}], fh)
    with open(f"{scratch}/docs/array/blank.json", "w") as fh:
        fh.write(" " * 5000 + '[{"negotiation_id": "NEG-Y"}]')
    back = files.read_json_documents(spark, f"{scratch}/docs/lines", schemas.NEGOTIATIONS).unionByName(
        files.read_json_documents(spark, f"{scratch}/docs/array", schemas.NEGOTIATIONS, arrays=True))
    assert back.count() == docs.count() + 42
    assert _same(files.read_json_documents(spark, f"{scratch}/docs/lines", schemas.NEGOTIATIONS), docs)
    partial = back.filter(F.col("negotiation_id") == "NEG-X").first()
    assert partial.contractor is None and partial.rounds == []


def test_document_ingest_counts(spark, data_root, scratch):
    docs = read_table(spark, f"{data_root}/sf0.001", "negotiations")
    files.write_json_documents(docs, f"{scratch}/docs")
    counts = {r.table_name: r.rows for r in jobs.ingest_negotiation_documents(spark, f"{scratch}/docs", database="io_docs").collect()}
    elements = docs.select(F.sum(F.size("rounds"))).first()[0]
    assert counts == {"negotiations": docs.count(), "negotiation_rounds": elements}


def test_replace_table_replaces_rows_and_columns(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    assert replace_table(first, "t", database="io_replace") == 3
    second = spark.createDataFrame([(9, "z", 1.5)], "id long, v string, w double")
    assert replace_table(second, "t", database="io_replace") == 1
    stored = spark.table("io_replace.t")
    assert stored.columns == ["id", "v", "w"] and [tuple(r) for r in stored.collect()] == [(9, "z", 1.5)]


def test_seeds_with_quoted_commas(spark, scratch):
    os.makedirs(f"{scratch}/seeds")
    with open(f"{scratch}/seeds/seed_product_catalog.csv", "w") as fh:
        fh.write("product_code,product_name,product_class,product_type,max_range_km,max_speed_ms\n"
                 "K-1,Kite 1,cargo,uav,120,40\n")
    with open(f"{scratch}/seeds/seed_component_categories.csv", "w") as fh:
        fh.write('category_name,description,category_group\n'
                 'airframe,"Frames, wings and booms",structural\n')
    counts = {r.table_name: r.rows for r in load_seeds(spark, f"{scratch}/seeds", database="io_seeds").collect()}
    assert counts == {"seed_product_catalog": 1, "seed_component_categories": 1}
    assert spark.table("io_seeds.seed_component_categories").first().description == "Frames, wings and booms"


def test_jdbc_bounds_are_computed_by_the_database():
    assert key_bounds_query("departments", "department_id") == (
        "(select min(department_id) as low, max(department_id) as high from departments) key_bounds")


def test_jdbc_ranges_cover_all_keys():
    assert range_options("department_id", 1, 40, 4) == {
        "partitionColumn": "department_id", "lowerBound": "1", "upperBound": "41", "numPartitions": "4"}
    assert range_options("department_id", None, None, 4) == {}
