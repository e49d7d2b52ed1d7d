"""Mix sources by temperature.

A source's weight is its share of all tokens to the power of an exponent, normalised.
At 1 the corpus stays as it is, at 0 all sources weigh the same. The exponent is bisected
for the flattest mixture within a target entropy and a limit on how often a document may
repeat. The weights become token budgets: every document is used at least once, and rarer
sources again in further passes, each pass in an order of its own, until their budget is met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hangar.llm.texts import read, store

#: A word ends at a space or at the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def mixing_exponent(sources: DataFrame, target_entropy: float, repeats: float, sections: int = 32, steps: int = 5) -> float:
    """Least exponent in 0..1 whose weights have at most ``target_entropy`` (as a part of the
    largest possible) and repeat no source more than ``repeats`` times.

    ``sources`` has ``share``. Each step evaluates ``sections`` exponents in one aggregation and
    goes on between the last that fails and the first that fits.
    """
    low, high = 0.0, 1.0
    log = F.ln("share")
    for _ in range(steps):
        tried = [low + (high - low) * i / sections for i in range(sections + 1)]
        sums = [F.struct(F.sum(F.exp(x * log)).alias("z"), F.sum(F.exp(x * log) * log).alias("l")).alias(f"e{i}") for i, x in enumerate(tried)]
        got = sources.agg(F.count(F.lit(1)).alias("n"), F.min(log).alias("least"), F.max(log).alias("most"), *sums).first()
        if got["n"] < 2:
            return 1.0
        fits = [_fits(got, i, x, target_entropy, repeats) for i, x in enumerate(tried)]
        at = fits.index(True) if True in fits else sections
        low, high = tried[max(0, at - 1)], tried[at]
    return high


def _fits(got: Row, i: int, x: float, target_entropy: float, repeats: float) -> bool:
    z, weighted = got[f"e{i}"]["z"], got[f"e{i}"]["l"]
    entropy = math.log(z) - x * weighted / z
    return entropy <= target_entropy * math.log(got["n"]) + 1e-12 and (1 - x) * (got["most"] - got["least"]) <= math.log(repeats) + 1e-12


def _unit(*cols: Column) -> Column:
    """A reproducible number from 0 to 1 for the given values."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit(2**52 - 1)) / F.lit(float(2**52))).cast("double")


def mix_sources(docs: DataFrame, target_entropy: float = 0.95, repeats: float = 2.0, block_tokens: int = 10_000_000,
                seed: int = 1, cells: int = 4096) -> DataFrame:
    """Repeat documents so that sources have their target weights, dealt evenly into blocks.

    Returns the rows of ``docs`` with all columns, as often as each is used, and ``mix_pass`` (0 for the
    first use), ``mix_weight`` (the source's weight), ``mix_block`` and ``mix_order`` (sort a block by it).
    No document is dropped. A null source is a source of its own; documents without a word weigh nothing
    and are used as often as their source's full passes. Repeated rows are chosen together. The last pass
    of a source is cut within one of ``cells`` parts of its order, so its budget is met to that part's share.
    An empty table gives no rows. Columns of ``docs`` with the names of the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_weight", "mix_block", "mix_order")]
    place = _unit(F.lit(seed), F.col("source"), F.col("text"))
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    parts = store(docs.select("source", F.floor(place * cells).alias("cell"), tokens.alias("tokens"))
                  .groupBy("source", "cell").agg(F.sum("tokens").alias("tokens")))
    total = parts.agg(F.sum("tokens").cast("double")).scalar()
    sources = store(parts.groupBy("source").agg(F.sum("tokens").cast("double").alias("tokens"))
                    .withColumn("share", F.greatest("tokens", F.lit(1.0)) / F.greatest(total, F.lit(1.0))))
    x = mixing_exponent(sources, target_entropy, repeats)
    most, scale = sources.agg(F.max("share")).scalar(), sources.agg(F.sum(F.pow("share", F.lit(x)))).scalar()
    plan = sources.select(F.col("source").alias("_source"), F.pow(most / F.col("share"), F.lit(1 - x)).alias("uses"),
                          (F.pow("share", F.lit(x)) / scale).alias("mix_weight"), F.col("tokens").alias("_tokens"))
    # Where the last, partial pass of each source ends: the first cells of its order that hold the rest of the budget.
    cell = F.struct("cell", "tokens")
    ends = parts.groupBy(F.col("source").alias("_source")).agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    rest = (F.col("uses") - F.floor("uses")) * F.col("_tokens")
    filled = F.aggregate("cells", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end")),
                         lambda a, c: F.when(a["sum"] + c["tokens"] / 2 <= F.col("rest"), F.struct((a["sum"] + c["tokens"]).alias("sum"), (c["cell"] + 1).alias("end")))
                         .otherwise(F.struct(F.lit(2**62).alias("sum"), a["end"].alias("end"))))
    plan = store(plan.join(ends, plan["_source"].eqNullSafe(ends["_source"])).drop(ends["_source"]).withColumn("rest", rest)
                 .select("_source", "uses", "mix_weight", filled["end"].alias("_end")))
    blocks = F.greatest(F.lit(1.0), F.ceil(total * most / F.pow(most, F.lit(x)) * scale / block_tokens))
    passes = F.floor("uses") + (F.floor(F.col("_place") * cells) < F.col("_end")).cast("long")
    # The caller's columns travel in one struct, so that they may have any names.
    used = (docs.select(F.struct(*kept).alias("row"), "source", place.alias("_place")).join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1))))
    spread = (F.col("mix_pass") + _unit(F.lit(seed), F.col("_place"), F.col("mix_pass"))) / F.ceil("uses")
    return used.withColumns({"mix_block": F.floor(spread * blocks).cast("long"), "mix_order": F.xxhash64(F.lit(seed), "_place", "mix_pass", "source")}).select(
        "row.*", "mix_pass", "mix_weight", "mix_block", "mix_order")


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per use of a document in the mixture: its source, the source's weight, and the place in the mixture."""
    return mix_sources(read(spark, data_dir, "documents")).select("doc_id", "source", "mix_weight", "mix_pass", "mix_block", "mix_order")
