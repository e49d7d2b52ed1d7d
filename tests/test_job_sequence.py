from decimal import Decimal

from hangar import schemas
from hangar.functions.expressions import pct
from hangar.plans import jobs
from hangar.sources.tables import read_table


def test_ingest_staging_and_marts_run_in_turn_twice(spark, data_root):
    sources = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in schemas.SOURCE_TABLES}
    seen = []
    for _ in range(2):
        jobs.ingest_all(spark, sources, "sequence")
        report = jobs.refresh_staging(spark, jobs.raw_tables(spark, "sequence"), fail=False)
        rows = jobs.refresh_marts(spark, jobs.raw_tables(spark, "sequence"), "sequence_marts")
        seen.append((report.count(), sorted(tuple(r) for r in rows.collect())))
        assert spark.table("stg_negotiation_rounds").count() > 0
    assert seen[0] == seen[1] and seen[0][1]


def test_percentages_of_money_keep_cents(spark):
    rows = [(Decimal(a), Decimal(b)) for a, b in (("100.40", "150.50"), ("135.50", "150.49"), ("0.39", "0.40"), ("1.00", "0.00"))]
    df = spark.createDataFrame(rows, "spent decimal(18,2), amount decimal(18,2)")
    assert [r[0] for r in df.select(pct("spent", "amount")).collect()] == [66.71, 90.04, 97.5, None]
