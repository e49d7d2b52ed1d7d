"""Negotiation documents: splitting, nesting, versions and outcomes.

A negotiation document carries 15 scalar fields and a ``rounds`` array of
structs.  Documents may arrive twice verbatim or as older versions of the
same negotiation; the operators here say explicitly how each treats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar import schemas
from hangar.functions import iso_date, trim_ws
from hangar.operators.staging import SQL_WHITESPACE

HEADER_COLUMNS = [name for name, _ in schemas.NEGOTIATION_HEADER_FIELDS]
ROUND_FIELDS = [f.name for f in schemas.NEGOTIATION_ROUND.fields]
DOCUMENT_COLUMNS = [f.name for f in schemas.NEGOTIATIONS.fields]


def negotiation_headers(docs: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """One flat row per document with its 15 scalar fields; ``rounds`` is dropped.

    ``rename`` maps a source key to its header column, for exports that name
    a field differently (for example the company contact).
    """
    rename = rename or {}
    inverse = {v: k for k, v in rename.items()}
    return docs.select(*[F.col(inverse.get(c, c)).alias(c) for c in HEADER_COLUMNS])


def negotiation_rounds(docs: DataFrame) -> DataFrame:
    """One row per element of ``rounds`` with its parent ``negotiation_id``.

    Uses the inner ``inline`` generator, so an empty or NULL array yields no
    row.  Repeated documents repeat their rounds.
    """
    return docs.select("negotiation_id", F.inline("rounds"))


NEGOTIATION_ROUNDS_SQL = """
select n.negotiation_id, r.round_number, r.date, r.proposed_by, r.unit_price_proposed,
       r.total_proposed, r.outcome, r.notes
from negotiations n, unnest(n.rounds) as u(r)
"""

NEGOTIATION_HEADERS_SQL = f"""
select {', '.join(HEADER_COLUMNS)} from negotiations
"""


def nest_negotiations(headers: DataFrame, rounds: DataFrame) -> DataFrame:
    """Rebuild documents from header rows and round rows (the inverse of the split).

    Rounds are gathered per negotiation and sorted by round number; a header
    without rounds gets an empty array, never NULL, and rounds without a
    header are dropped.  Both sides are shuffled once on ``negotiation_id``.
    """
    element = F.struct(*[F.col(c) for c in ROUND_FIELDS])
    nested = rounds.groupBy(F.col("negotiation_id").alias("_nid")).agg(
        F.array_sort(F.collect_list(element)).alias("rounds")
    )
    empty = F.array().cast(schemas.NEGOTIATIONS["rounds"].dataType)
    joined = headers.join(nested, headers.negotiation_id == nested._nid, "left")
    cols = [F.coalesce(F.col("rounds"), empty).alias("rounds") if c == "rounds" else F.col(c)
            for c in DOCUMENT_COLUMNS]
    return joined.select(*cols)


def _version_key(docs: DataFrame):
    """Ordering of document versions: latest ``last_update`` (NULL oldest), then the
    longest ``rounds`` array, then a content hash so that the choice between two
    different documents of equal date and length does not depend on input order."""
    d = iso_date("last_update")
    return F.struct(
        d.isNotNull().alias("has_date"),
        d.alias("date"),
        F.coalesce(F.size("rounds"), F.lit(-1)).alias("n_rounds"),
        F.xxhash64(*[F.col(c) for c in docs.columns]).alias("tiebreak"),
    )


def negotiation_latest_versions(docs: DataFrame) -> DataFrame:
    """Keep one current document per negotiation id; NULL ids are dropped.

    Each task sorts its documents by id and keeps the best version of each before the
    shuffle, so repeated exports never travel twice.  Idempotent.
    """
    best = (
        docs.filter(F.col("negotiation_id").isNotNull())
        .groupBy("negotiation_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in docs.columns]), _version_key(docs)).alias("_doc"))
    )
    return best.select(*[F.col(f"_doc.{c}").alias(c) for c in docs.columns])


def negotiation_outcomes(docs: DataFrame) -> DataFrame:
    """Derive round count, last round date and outcome per negotiation from its rounds.

    The last round has the highest round number (ties: later date, then
    outcome ascending).  ``accepted`` means signed and ``rejected`` lost;
    the last round's prices are final only when signed.  Repeated copies of a
    round change neither the distinct round count nor the last round, so no
    separate de-duplication pass is needed.
    """
    r = negotiation_rounds(docs)
    rd = iso_date("date")
    order = F.struct(
        F.col("round_number").isNull(),
        -F.col("round_number"),
        rd.isNull(),
        -F.unix_date(rd),
        F.col("outcome").isNull(),
        F.col("outcome"),
    )
    last = (
        r.groupBy("negotiation_id")
        .agg(
            F.size(F.collect_set("round_number")).cast("long").alias("num_rounds"),
            F.min_by(F.struct("date", "outcome", "unit_price_proposed", "total_proposed"), order).alias("_last"),
        )
    )
    outcome = (
        F.when(F.col("_last.outcome") == "accepted", "contract_signed")
        .when(F.col("_last.outcome") == "rejected", "deal_lost")
        .otherwise("still_negotiating")
    )
    signed = outcome == "contract_signed"
    return last.select(
        "negotiation_id",
        "num_rounds",
        iso_date("_last.date").alias("last_update"),
        outcome.alias("final_outcome"),
        F.when(signed, F.col("_last.unit_price_proposed")).alias("final_unit_price"),
        F.when(signed, F.col("_last.total_proposed")).alias("final_total_value"),
    )


NEGOTIATION_OUTCOMES_SQL = """
with r as (
  select distinct n.negotiation_id, r.round_number, r.date, r.proposed_by, r.unit_price_proposed,
         r.total_proposed, r.outcome, r.notes
  from negotiations n, unnest(n.rounds) as u(r)),
ranked as (
  select *, row_number() over (partition by negotiation_id
           order by round_number desc nulls last, try_cast(date as date) desc nulls last, outcome asc nulls last) as rn,
         count(distinct round_number) over (partition by negotiation_id) as num_rounds
  from r)
select negotiation_id, num_rounds, try_cast(date as date) as last_update,
       case when outcome = 'accepted' then 'contract_signed' when outcome = 'rejected' then 'deal_lost'
            else 'still_negotiating' end as final_outcome,
       case when outcome = 'accepted' then unit_price_proposed end as final_unit_price,
       case when outcome = 'accepted' then total_proposed end as final_total_value
from ranked where rn = 1
"""


def negotiation_outcome_counts(docs: DataFrame) -> DataFrame:
    """Documents in total and per final outcome; every row counts."""
    o = F.col("final_outcome")
    return docs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(o == "contract_signed").cast("long").alias("signed"),
        F.count_if(o == "deal_lost").cast("long").alias("lost"),
        F.count_if(o == "still_negotiating").cast("long").alias("ongoing"),
    )


NEGOTIATION_OUTCOME_COUNTS_SQL = """
select count(*) as total,
       count(*) filter (where final_outcome = 'contract_signed') as signed,
       count(*) filter (where final_outcome = 'deal_lost') as lost,
       count(*) filter (where final_outcome = 'still_negotiating') as ongoing
from negotiations
"""


def name_key(col):
    """Matching key for customer names: trimmed of white space and lower-cased."""
    return F.lower(trim_ws(col))


def negotiation_contractor_match(docs: DataFrame, contractors: DataFrame) -> DataFrame:
    """Resolve the customer names written in documents to customer ids.

    Each distinct name text is counted first, so the join sees one row per text;
    a text matching several customers gives several rows, and a text matching
    none gives one row with a NULL id.
    """
    texts = (
        docs.filter(F.col("contractor").isNotNull())
        .groupBy("contractor")
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("_key", name_key("contractor"))
    )
    names = contractors.filter(F.col("name").isNotNull()).select(
        "contractor_id", name_key("name").alias("_ckey")
    )
    return texts.join(names, texts._key == names._ckey, "left").select("contractor", "contractor_id", "documents")


NEGOTIATION_CONTRACTOR_MATCH_SQL = f"""
with t as (select contractor, count(*) as documents from negotiations where contractor is not null group by 1)
select t.contractor, c.contractor_id, t.documents
from t left join contractors c
  on lower(trim(t.contractor, {SQL_WHITESPACE})) = lower(trim(c.name, {SQL_WHITESPACE}))
"""


def signed_deal_price_check(docs: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Compare each signed negotiation's final value with its linked order's total price."""
    signed = (
        docs.filter((F.col("final_outcome") == "contract_signed") & F.col("linked_order_id").isNotNull())
        .select("negotiation_id", "linked_order_id", "final_total_value")
        .distinct()
    )
    orders = sales_orders.select(F.col("order_id").alias("_oid"),
                                 F.col("total_price").cast("double").alias("order_total"))
    return signed.join(orders, signed.linked_order_id == orders._oid, "left").select(
        "negotiation_id",
        "linked_order_id",
        "final_total_value",
        "order_total",
        (F.col("final_total_value") - F.col("order_total")).alias("difference"),
    )


SIGNED_DEAL_PRICE_CHECK_SQL = """
with s as (select distinct negotiation_id, linked_order_id, final_total_value from negotiations
           where final_outcome = 'contract_signed' and linked_order_id is not null)
select s.*, cast(o.total_price as double) as order_total,
       s.final_total_value - cast(o.total_price as double) as difference
from s left join sales_orders o on s.linked_order_id = o.order_id
"""


def negotiation_concessions_by_round(docs: DataFrame) -> DataFrame:
    """How offers move through a negotiation: per round number, how many rounds, who
    proposed, the mean offered unit price as a share of list price (documents with a
    positive list price), and how the rounds ended.  Every document row counts, like
    the negotiation mart.
    """
    r = docs.select("negotiation_id", "initial_list_price", F.inline("rounds"))
    ratio = F.when(F.col("initial_list_price") > 0, F.col("unit_price_proposed") / F.col("initial_list_price"))
    return r.groupBy("round_number").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("proposed_by") == "contractor").cast("long").alias("by_contractor"),
        F.count_if(F.col("proposed_by") == "company").cast("long").alias("by_company"),
        (F.sum(ratio.cast("decimal(38,10)")).cast("double") / F.count(ratio)).alias("avg_price_to_list"),
        F.count_if(F.col("outcome") == "accepted").cast("long").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").cast("long").alias("rejected"),
        F.count_if(F.col("outcome") == "counter_offered").cast("long").alias("countered"),
    )


NEGOTIATION_CONCESSIONS_BY_ROUND_SQL = """
select r.round_number, count(*) as rounds,
       count(*) filter (where r.proposed_by = 'contractor') as by_contractor,
       count(*) filter (where r.proposed_by = 'company') as by_company,
       avg(case when n.initial_list_price > 0 then r.unit_price_proposed / n.initial_list_price end) as avg_price_to_list,
       count(*) filter (where r.outcome = 'accepted') as accepted,
       count(*) filter (where r.outcome = 'rejected') as rejected,
       count(*) filter (where r.outcome = 'counter_offered') as countered
from negotiations n, unnest(n.rounds) as u(r)
group by 1
"""
