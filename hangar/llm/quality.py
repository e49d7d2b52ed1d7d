"""Text quality with thresholds learned from the corpus.

What is usual differs by language and source, so no fixed cutoff fits all. A
mergeable quantile sketch (KLL) of each measure is kept per language and source; a
document is rejected when a measure lies far outside the middle half of its own
group. Groups too small to tell use their language's merged sketches, then all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import texts
from hangar.llm.texts import read, store

# Measures that are too high in bad text, with the least distance from the usual that counts.
MEASURES = {"symbols_per_word": 0.1, "chars_per_word": 1.0, "repeated_lines": 0.25, "repeated_words": 0.05,
            "capitals": 0.15, "exclamations": 0.1}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT = 5


def _later_copies(codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes equal an earlier one of their row, and which equal any other one."""
    order = np.lexsort((codes, row))
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[order][1:] == codes[order][:-1]) & (row[order][1:] == row[order][:-1])
    later, any_other = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    later[order] = same
    any_other[order] = same | np.append(same[1:], False)
    return later, any_other


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, _, codes, firsts = texts.words(data, offsets)
    row = texts.row_of(firsts)
    whole = row[:max(0, len(row) - _REPEAT + 1)] == row[_REPEAT - 1:]
    at = np.flatnonzero(whole)
    _, repeated = _later_copies(texts.grams(codes, _REPEAT)[at], row[at])
    cover = np.zeros(len(row) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + _REPEAT, -1)
    line_codes, full, line_firsts = texts.lines(data, offsets)
    line_row = texts.row_of(line_firsts)
    copies, _ = _later_copies(line_codes[full], line_row[full])
    rows = len(offsets) - 1
    return [np.diff(firsts), texts.per_row(~texts._BLANK[data] & ((data & 0xC0) != 0x80), offsets),
            texts.per_row(_SYMBOL[data], offsets), np.bincount(line_row[full][copies], minlength=rows),
            texts.per_row(np.cumsum(cover[:-1]) > 0, firsts), np.bincount(line_row[full], minlength=rows),
            texts.per_row((data >= 65) & (data <= 90), offsets), texts.per_row(data == 33, offsets)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.stack(_count(data, offsets)) for _, _, data, offsets in texts.slices(batch.column("text"))]
        if found:
            counts = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), batch.column("source"), *(pa.array(x, pa.int64()) for x in counts)],
                names=["doc_id", "lang", "source", *_COUNTS])


def judge_quality(docs: DataFrame, spread: float = 6.0, least_group: int = 200, least_words: int = 10,
                  most_repeated: int = 20) -> DataFrame:
    """Measure every text and say whether it stays.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` per cent of
    them in a five-word window that the text holds twice. Others stay unless a measure exceeds its
    group's upper quartile by ``spread`` times the distance between the quartiles (and by the
    measure's least distance). A null or blank text has no words and fails; a null language or
    source is a group of its own; an empty table gives no rows.
    """
    columns = ", ".join(f"{c} long" for c in _COUNTS)
    counts = store(docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
                   .mapInArrow(_measure, f"doc_id long, lang string, source string, {columns}"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    n = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    measured = counts.withColumns({
        "base_failed": failed, "symbols_per_word": F.col("n_symbols") / n, "chars_per_word": F.col("word_chars") / n,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeated_words": F.col("n_repeat_words") / n,
        "capitals": F.col("n_capitals") / chars, "exclamations": F.col("n_exclamations") / n})
    usual = measured.filter(~F.col("base_failed"))
    groups = usual.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    groups = store(groups)

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def limits(sketches: DataFrame, *keys: str) -> DataFrame:
        def limit(m: str):
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            return high + F.greatest(spread * (high - low), F.lit(MEASURES[m]))
        return sketches.filter(F.col("n") >= (least_group if keys else 1)).select(
            *(F.col(k).alias(f"_{k}") for k in keys), F.struct(*(limit(m).alias(m) for m in MEASURES)).alias("limit" + "_".join(["", *keys])))

    joined = measured
    for keys in (("lang", "source"), ("lang",)):
        table = limits(groups if len(keys) == 2 else merged(*keys), *keys)
        on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        joined = joined.join(table, on, "left").drop(*(f"_{k}" for k in keys))
    overall = limits(merged()).select("limit").scalar()
    joined = joined.withColumn("limit", F.coalesce("limit_lang_source", "limit_lang", overall))
    outside = F.lit(False)
    for m in MEASURES:
        outside = outside | (F.col(m) > F.col("limit")[m])
    return joined.select("doc_id", *_COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).alias("kept"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its measures, and whether it is good enough to keep."""
    return judge_quality(read(spark, data_dir, "documents"))
