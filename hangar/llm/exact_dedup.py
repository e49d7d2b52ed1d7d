"""Exact duplicates of texts, with frequent texts split off from the shuffle.

A text that makes up a third of all rows would send a third of all rows to one
task. Misra-Gries summaries of each partition therefore name the digests that may
be frequent; their exact counts and survivors, at most ``counters`` rows, are
broadcast and settle those rows where they lie. Only the other digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.llm.texts import lower_ascii, read, store


def _frequent(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch["text_sha256"].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"text_sha256": held.index.astype(str), "seen": held.to_numpy("int64")})

    return summarise


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """Say for every row which row of the same text stays.

    Texts are the same when they are identical after lower-casing A to Z; a null text is empty.
    The row with the largest id stays, a null id being the smallest; of repeated rows with one
    id exactly one stays. An empty table gives no rows; other columns are ignored.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digest = F.sha2(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256)
    rows = store(docs.select(F.col(id_col).alias("id"), digest.alias("text_sha256"),
                             F.monotonically_increasing_id().alias("row")))
    survivor = F.max(F.struct("id", "row"))
    maybe = (rows.select("text_sha256").mapInPandas(_frequent(counters), "text_sha256 string, seen long")
             .groupBy("text_sha256").agg(F.sum("seen").alias("seen")).filter("seen > 1")
             .orderBy(F.desc("seen"), "text_sha256").limit(counters).select("text_sha256"))
    winners = store(rows.join(F.broadcast(maybe), "text_sha256").groupBy("text_sha256")
                    .agg(F.count(F.lit(1)).alias("group_size"), survivor.alias("best")))
    light = rows.join(F.broadcast(winners), "text_sha256", "left_anti")
    group = Window.partitionBy("text_sha256")
    settled = rows.join(F.broadcast(winners), "text_sha256").unionByName(
        light.withColumns({"group_size": F.count(F.lit(1)).over(group), "best": survivor.over(group)}))
    return settled.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever these are called.

    ``exact_duplicates`` says which these are, and what it does with null texts, null ids and repeated rows.
    """
    same = exact_duplicates(docs, id_col, text_col)
    stay = same.groupBy(F.col(id_col).alias("id"), F.col("text_sha256").alias("sha")).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies")).filter("kept")
    digest = F.sha2(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), 256)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), digest.alias("digest"))
    found = rows.join(stay, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("sha")))
    # Rows repeated with their id need one more step; there are few, if any.
    again = found.filter("copies > 1").dropDuplicates(["digest"])
    return found.filter("copies = 1").unionByName(again).select("row.*")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the copy that stays in its place, and whether it is that copy."""
    return exact_duplicates(read(spark, data_dir, "documents"))
