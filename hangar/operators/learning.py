"""Predictive reports: late-delivery risk, negotiation outcome and revenue forecast.

Training and scoring are Spark ML pipelines, distributed like any other job;
features are built with DataFrame expressions and aggregates.  Nothing is
cached here: the logistic regression persists its own training rows while it
iterates and releases them afterwards.  The revenue
forecast needs no model library at all: per-product least-squares trends come
from grouped sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.functions import days_between, iso_date, month_start
from hangar.operators.negotiations import negotiation_latest_versions


def _classifier(categorical: list[str], numeric: list[str], label: str = "label") -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                        outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, vec, lr])


def _positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# ---- late delivery ----------------------------------------------------------

def delivery_features(sales_orders: DataFrame, contractors: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: lead time granted, size, price per unit, product class and customer type.

    Missing numbers become 0 and missing categories ``unknown``, so every order
    can be scored.
    """
    c = contractors.select(F.col("contractor_id").alias("_cid"), F.coalesce("client_type", F.lit("unknown")).alias("client_type"))
    p = products.select(F.col("product_id").alias("_pid"), F.coalesce("product_class", F.lit("unknown")).alias("product_class"))
    o = sales_orders.join(c, sales_orders.contractor_id == c._cid, "left").join(
        p, sales_orders.product_id == p._pid, "left")
    return o.select(
        "order_id", "status", "actual_delivery_date", "delivery_deadline",
        F.coalesce(days_between("delivery_deadline", "order_date").cast("double"), F.lit(0.0)).alias("lead_days"),
        F.log1p(F.coalesce(F.col("quantity"), F.lit(0)).cast("double")).alias("log_quantity"),
        F.log1p(F.coalesce(F.col("total_price").cast("double") / F.greatest(F.col("quantity"), F.lit(1)),
                           F.lit(0.0))).alias("log_unit_price"),
        F.coalesce(F.month("order_date").cast("double"), F.lit(0.0)).alias("order_month_of_year"),
        F.coalesce(F.col("client_type"), F.lit("unknown")).alias("client_type"),
        F.coalesce(F.col("product_class"), F.lit("unknown")).alias("product_class"),
    )


DELIVERY_NUMERIC = ["lead_days", "log_quantity", "log_unit_price", "order_month_of_year"]
DELIVERY_CATEGORICAL = ["client_type", "product_class"]


def late_delivery_training_set(features: DataFrame) -> DataFrame:
    """Delivered orders with both dates, labelled 1 when delivered after the deadline."""
    done = features.filter(F.col("actual_delivery_date").isNotNull() & F.col("delivery_deadline").isNotNull())
    return done.withColumn("label", (F.col("actual_delivery_date") > F.col("delivery_deadline")).cast("double"))


def fit_late_delivery(training: DataFrame):
    return _classifier(DELIVERY_CATEGORICAL, DELIVERY_NUMERIC).fit(training)


def late_delivery_model(sales_orders: DataFrame, contractors: DataFrame, products: DataFrame) -> DataFrame:
    """Chance that each open order (status ``active``, not yet delivered) misses its deadline.

    Learns from every delivered order, then scores the open ones:
    (order_id, delivery_deadline, late_probability).
    """
    feats = delivery_features(sales_orders, contractors, products)
    model = fit_late_delivery(late_delivery_training_set(feats))
    open_orders = feats.filter((F.col("status") == "active") & F.col("actual_delivery_date").isNull())
    scored = model.transform(open_orders)
    return scored.select("order_id", "delivery_deadline", _positive_probability(scored).alias("late_probability"))


# ---- negotiation outcome ----------------------------------------------------

def negotiation_features(docs: DataFrame) -> DataFrame:
    """Per current document: size, list price, product and how the counter-offers moved.

    Only ``counter_offered`` rounds are used: the deciding round of a closed
    negotiation (accepted or rejected) would give its outcome away, and an
    open negotiation has no such round yet.
    """
    current = negotiation_latest_versions(docs)
    counters = F.array_sort(F.filter("rounds", lambda r: r["outcome"] == "counter_offered"))
    first = F.try_element_at(counters, F.lit(1))
    last = F.try_element_at(counters, F.lit(-1))
    listed = F.col("initial_list_price")
    return current.select(
        "negotiation_id", "final_outcome",
        F.log1p(F.coalesce(F.col("quantity"), F.lit(0)).cast("double")).alias("log_quantity"),
        F.log1p(F.coalesce(listed, F.lit(0.0))).alias("log_list_price"),
        F.size(counters).cast("double").alias("counter_offers"),
        F.coalesce(F.when(listed > 0, first["unit_price_proposed"] / listed), F.lit(1.0)).alias("first_offer_ratio"),
        F.coalesce(F.when(listed > 0, last["unit_price_proposed"] / listed), F.lit(1.0)).alias("last_offer_ratio"),
        F.coalesce(days_between(iso_date("last_update"), iso_date("start_date")), F.lit(0)).cast("double")
        .alias("duration_days"),
        F.coalesce(last["proposed_by"], F.lit("none")).alias("last_proposed_by"),
        F.coalesce(F.col("product_code"), F.lit("none")).alias("product_code"),
    )


NEGOTIATION_NUMERIC = ["log_quantity", "log_list_price", "counter_offers", "first_offer_ratio", "last_offer_ratio",
                       "duration_days"]
NEGOTIATION_CATEGORICAL = ["last_proposed_by", "product_code"]


def negotiation_training_set(features: DataFrame) -> DataFrame:
    """Closed negotiations, labelled 1 when signed and 0 when lost."""
    closed = features.filter(F.col("final_outcome").isin("contract_signed", "deal_lost"))
    return closed.withColumn("label", (F.col("final_outcome") == "contract_signed").cast("double"))


def fit_negotiation_outcome(training: DataFrame):
    return _classifier(NEGOTIATION_CATEGORICAL, NEGOTIATION_NUMERIC).fit(training)


def negotiation_outcome_model(docs: DataFrame) -> DataFrame:
    """Chance that each open negotiation ends signed, learned from closed ones.

    Uses the current version of each document: (negotiation_id, signed_probability).
    """
    feats = negotiation_features(docs)
    model = fit_negotiation_outcome(negotiation_training_set(feats))
    open_docs = feats.filter(F.col("final_outcome") == "still_negotiating")
    scored = model.transform(open_docs)
    return scored.select("negotiation_id", _positive_probability(scored).alias("signed_probability"))


# ---- revenue forecast -------------------------------------------------------

def _month_index(col) -> F.Column:
    return (F.year(col) * 12 + F.month(col) - 1).cast("long")


def monthly_revenue_forecast(sales_orders: DataFrame, horizon: int = 3,
                             excluded_statuses: tuple[str, ...] = ("cancelled", "terminated")) -> DataFrame:
    """Forecast each product's revenue for the ``horizon`` months after the data ends.

    A least-squares line over the product's monthly revenue from its first
    month with sales to the last month in the data, months without sales
    counting as zero.  Only grouped sums are needed: sums of t and t^2 over the
    month span are closed-form, so empty months are never materialized.
    Columns: product_id, forecast_month, forecast_revenue, history_months.
    """
    kept = sales_orders.filter(~F.coalesce(F.col("status").isin(*excluded_statuses), F.lit(False))
                               & F.col("order_date").isNotNull())
    monthly = kept.groupBy("product_id", _month_index(month_start("order_date")).alias("t")).agg(
        F.sum("total_price").cast("double").alias("y"))
    last_t = kept.select(F.max(_month_index("order_date"))).scalar()
    per_product = monthly.groupBy("product_id").agg(
        F.min("t").alias("t0"), F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    t0, tn = F.col("t0").cast("double"), last_t.cast("double")
    n = tn - t0 + 1
    st = (t0 + tn) * n / 2
    stt = (tn * (tn + 1) * (2 * tn + 1) - (t0 - 1) * t0 * (2 * t0 - 1)) / 6
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(0.0)
    fitted = per_product.select(
        "product_id", n.cast("long").alias("history_months"), slope.alias("slope"),
        ((F.col("sy") - slope * st) / n).alias("intercept"), last_t.alias("last_t"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t = F.col("last_t") + F.col("h")
    month = F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "product_id",
        month.alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * t.cast("double")).alias("forecast_revenue"),
        "history_months",
    )
