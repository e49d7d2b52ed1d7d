"""Queries without an exact SQL statement, checked against direct computations."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hangar import schemas
from hangar.operators import insights, learning
from hangar.sources.tables import read_table


def _nearest_rank(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def test_lead_time_percentiles_are_nearest_rank(spark):
    # A skewed supplier (a third of all orders) plus small and odd groups, with negative lead times.
    rng = np.random.default_rng(7)
    po, comp = [], [(1, "c", "airframe", None, None, 1), (2, "c", "airframe", None, None, 2),
                    (3, "c", "airframe", None, None, None)]
    base = dt.date(2025, 1, 1)
    for i in range(3000):
        c = 1 if i % 3 == 0 else int(rng.integers(2, 5))
        lead = int(rng.integers(-5, 60))
        po.append((i, c, 1, base, base + dt.timedelta(days=lead), "delivered", 1))
    po.append((9999, 2, 1, base, None, "ordered", 1))
    got = insights.supplier_lead_time_percentiles(spark.createDataFrame(po, schemas.PURCHASE_ORDERS),
                                                  spark.createDataFrame(comp, schemas.COMPONENTS)).collect()
    groups = {}
    sup = {1: 1, 2: 2, 3: None, 4: None}
    for _, c, _, o, d, _, _ in po:
        if d is not None:
            groups.setdefault(sup[c], []).append((d - o).days)
    assert {r.supplier_id: (r.orders, r.median_days, r.p90_days) for r in got} == {
        k: (len(v), _nearest_rank(v, 0.5), _nearest_rank(v, 0.9)) for k, v in groups.items()}


def test_revenue_forecast_matches_least_squares(spark):
    # Product 1 sells in months 0, 1 and 3 (month 2 is empty); product 2 only in the last month.
    def order(i, pid, month, price):
        d = dt.date(2025, 1 + month, 10)
        return (i, 1, 1, Decimal(price), "USD", d, d, None, "fulfilled", 1, pid)
    data = [order(1, 1, 0, "100.00"), order(2, 1, 1, "150.00"), order(3, 1, 1, "50.00"),
            order(4, 1, 3, "400.00"), order(5, 2, 3, "70.00"),
            (6, 1, 1, Decimal("999.00"), "USD", dt.date(2025, 2, 1), None, None, "terminated", 1, 1)]
    got = learning.monthly_revenue_forecast(spark.createDataFrame(data, schemas.SALES_ORDERS), horizon=2).collect()
    slope, intercept = np.polyfit([0, 1, 2, 3], [100.0, 200.0, 0.0, 400.0], 1)
    by = {(r.product_id, r.forecast_month): r for r in got}
    for h, month in ((4, dt.date(2025, 5, 1)), (5, dt.date(2025, 6, 1))):
        assert by[(1, month)].forecast_revenue == pytest.approx(intercept + slope * h)
        assert by[(1, month)].history_months == 4
        assert by[(2, month)].forecast_revenue == pytest.approx(70.0)


def test_negotiation_model_beats_chance_on_held_out_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "negotiations")
    feats = learning.negotiation_training_set(learning.negotiation_features(docs))
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = learning.fit_negotiation_outcome(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.7


def test_late_delivery_model_is_calibrated_on_held_out_orders(spark, data_root):
    d = f"{data_root}/sf0.01"
    feats = learning.delivery_features(read_table(spark, d, "sales_orders"), read_table(spark, d, "contractors"),
                                       read_table(spark, d, "products"))
    train, test = learning.late_delivery_training_set(feats).randomSplit([0.7, 0.3], seed=3)
    scored = learning.fit_late_delivery(train).transform(test)
    row = scored.select(F.avg("label").alias("rate"),
                        F.avg(learning._positive_probability(scored)).alias("mean_p")).first()
    assert abs(row.rate - row.mean_p) < 0.05
    out = learning.late_delivery_model(read_table(spark, d, "sales_orders"), read_table(spark, d, "contractors"),
                                       read_table(spark, d, "products"))
    assert out.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_latest_versions_keep_a_best_input_document(spark, data_root):
    from hangar.operators.negotiations import negotiation_latest_versions

    docs = read_table(spark, f"{data_root}/odd", "negotiations")
    inputs = {}
    for r in docs.collect():
        if r.negotiation_id is not None:
            inputs.setdefault(r.negotiation_id, []).append(r)

    def rank(r):
        day = dt.date.fromisoformat(r.last_update) if r.last_update else None
        return (day is not None, day or dt.date.min, len(r.rounds) if r.rounds is not None else -1)

    kept = negotiation_latest_versions(docs).collect()
    assert sorted(r.negotiation_id for r in kept) == sorted(inputs)
    for r in kept:
        assert r in inputs[r.negotiation_id]
        assert rank(r) == max(rank(x) for x in inputs[r.negotiation_id])
