"""Laws that hold on any input: row preservation, totals, inverse operations, exact rounding."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hangar.functions import pct
from hangar.operators import negotiations
from hangar.plans import reports
from hangar.plans.models import STAGING_MODELS
from hangar.sources.tables import read_table


@pytest.mark.parametrize("model", sorted(m for m, (_, t) in STAGING_MODELS.items()
                                         if t not in ("budgets", "milestones", "production_lines", "production_orders",
                                                      "production_stages", "research_projects")
                                         and m != "stg_negotiation_rounds"))
def test_staging_keeps_every_row(spark, data_root, model):
    d = f"{data_root}/odd"
    assert getattr(reports, model)(spark, d).count() == read_table(spark, d, STAGING_MODELS[model][1]).count()


def test_last_running_total_is_the_grand_total(spark, data_root):
    d = f"{data_root}/odd"
    summary = reports.mart_sales_summary(spark, d)
    last = summary.groupBy("product_id").agg(
        F.max_by("cumulative_revenue", F.coalesce(F.col("order_month"), F.lit("9999-12-31").cast("date"))).alias("last"),
        F.sum("total_revenue").alias("total"))
    assert last.filter(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_nesting_inverts_the_split(spark, data_root):
    docs = negotiations.negotiation_latest_versions(read_table(spark, f"{data_root}/odd", "negotiations"))
    rebuilt = negotiations.nest_negotiations(negotiations.negotiation_headers(docs),
                                             negotiations.negotiation_rounds(docs))
    # Rounds come back sorted by round number; compare with the same order.
    ordered = docs.withColumn("rounds", F.array_sort("rounds"))
    assert rebuilt.exceptAll(ordered).count() == 0 and ordered.exceptAll(rebuilt).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_pct_rounds_the_exact_quotient(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(pct("a", "b").alias("p")).collect()]
    want = [float((Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            for a, b in pairs]
    assert got == want
