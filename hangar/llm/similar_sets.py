"""Documents whose sets of word shingles are nearly the same.

Candidates come from prefixes: two sets that overlap enough share several of their first
shingles in any fixed order. Only sets that share enough of them with others go on, and the
most frequent of these shingles, such as those of a common passage, may then be left out.
What is still connected is compared exactly within one task, on an inverted index whose lists
are ordered by set size and position, so that sets of unfit size are skipped. The overlaps of
a set with all others are derived from those of a similar set: only the lists of the shingles
in which the two differ are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import texts
from hangar.llm.components import components
from hangar.llm.texts import read, store

#: Every how many-th shingle two similar sets must share more of their prefixes.
_SHARED_EVERY = 10


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each row, laid end to end, and where each row's begin.

    A row with fewer than ``size`` words has one shingle of all its words; one without words has none.
    """
    _, _, codes, firsts = texts.words(data, offsets, lower=True)
    row = texts.row_of(firsts)
    at = np.flatnonzero(row[:max(0, len(row) - size + 1)] == row[size - 1:])
    found, owner = texts.grams(codes, size)[at], row[at]
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [texts.grams(codes[firsts[i]:firsts[i] + count[i]], count[i])[0] + np.uint64(count[i]) for i in short]
    found, owner = np.append(found, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def _set_id(codes: np.ndarray) -> int:
    return int(texts.mix(texts.mix(codes + np.uint64(1)).sum(keepdims=True) + np.uint64(len(codes))).view(np.int64)[0])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number the groups of sets that are linked, directly or through others.

    Sets link when their intersection is at least ``percent`` per cent of their union.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    token, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.append(0, np.cumsum(size))
    lists = np.repeat(np.arange(len(order)), size)[np.argsort(flat, kind="stable")]
    ends = np.cumsum(np.bincount(flat, minlength=len(token)))
    begins = np.append(0, ends[:-1])

    def read_lists(tokens: np.ndarray) -> np.ndarray:
        """How many of ``tokens`` each set holds."""
        tokens = tokens[ends[tokens] - begins[tokens] > 1]
        count = ends[tokens] - begins[tokens]
        at = np.repeat(ends[tokens] - np.cumsum(count), count) + np.arange(int(count.sum()))
        return np.bincount(lists[at], minlength=len(order))

    group = np.arange(len(order))
    last, overlap = np.zeros(0, int), np.zeros(len(order), int)
    for i in range(len(order)):
        own = flat[bounds[i]:bounds[i + 1]]
        added, gone = np.setdiff1d(own, last, assume_unique=True), np.setdiff1d(last, own, assume_unique=True)
        if len(added) + len(gone) < len(own):
            overlap = overlap + read_lists(added) - read_lists(gone)
        else:
            overlap = read_lists(own)
        last = own
        # Lists are in order of size: only the block of larger sets within reach can link.
        stop = np.searchsorted(size, size[i] * 100 // percent, "right")
        both = overlap[i + 1:stop]
        near = i + 1 + np.flatnonzero(100 * both >= percent * (size[i] + size[i + 1:stop] - both))
        for other in np.unique(group[near]):
            if other != group[i]:
                group[group == other] = group[i]
    out = np.empty(len(order), int)
    out[order] = group
    return out


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, task_shingles: int = 4_000_000) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Words are lower-cased for A to Z and end at white space. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, ``stays``, true for one document of each group, and ``text_key``. A null, empty or blank text has an empty set and
    links with nothing, so its component is its own id. Repeated rows and rows of equal sets are linked;
    null ids are ignored as component ids unless a component has no other. An empty table gives no rows.
    Sets are told apart by 64-bit codes.
    """
    def prefix(count: int) -> int:
        return count - -(-percent * count // 100) + 1 + count // _SHARED_EVERY

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column("text")):
                codes, bounds = shingle_sets(data, offsets, size)
                rows = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in ("doc_id", "text_key")), pa.array([_set_id(x) for x in rows], pa.int64()),
                     pa.array(np.diff(bounds), pa.int64()), pa.array([x[:prefix(len(x))].view(np.int64) if len(x) else [] for x in rows], pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "set_id", "n_shingles", "prefix"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    held = store(keyed.mapInArrow(describe, "doc_id long, text_key long, set_id long, n_shingles long, prefix array<long>"))
    sets = store(held.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(texts.NO_ID)).alias("id"), "text_key")).alias("one"),
        F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix")))

    # Shingles of prefixes that more than one set has, and the sets that have enough of them. Without the others,
    # fewer shingles are shared, so this is done twice: sets that meet by chance drop out, similar ones never do.
    least = F.floor(F.ceil(F.col("n") * percent / 100) / _SHARED_EVERY)
    near = sets.select("set_id", "n", F.col("prefix").alias("shared"))
    for _ in range(2):
        firsts = near.select("set_id", "n", F.explode("shared").alias("shingle"))
        shared = firsts.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).filter("often > 1")
        near = store(firsts.join(shared, "shingle").groupBy("set_id").agg(
            F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("often", "shingle"))).getField("shingle").alias("shared"))
            .filter(F.size("shared") > least))
    # The most frequent may go, as long as two similar sets keep one in common.
    near = near.select("set_id", F.slice("shared", F.lit(1), F.size("shared") - least.cast("int")).alias("shared"))
    met = near.select("set_id", F.explode("shared").alias("shingle"))
    centre = met.groupBy("shingle").agg(F.min("set_id").alias("v"), F.max("set_id").alias("most")).filter("v < most").drop("most")
    groups = components(met.join(centre, "shingle").select(F.col("set_id").alias("u"), "v"))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    # Groups go to tasks whole; a group beyond a task's size is cut into blocks, and each pair of blocks is a task.
    members = store(groups.join(sets.select("set_id", "n", "one"), F.col("node") == F.col("set_id")).drop("node"))
    load = members.groupBy("root").agg(F.sum("n").alias("load"))
    tasks = F.greatest(F.lit(1), F.ceil(4 * load.agg(F.coalesce(F.sum("load"), F.lit(0))).scalar() / task_shingles))
    blocks = load.select("root", F.ceil(2 * F.col("load") / task_shingles).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = members.join(blocks, "root").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "one", "set_id", F.when(F.col("blocks") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), tasks)).alias("task"),
        F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"))
    places = dealt.groupBy("one", "set_id").agg(F.collect_set(F.struct("task", "low", "high")).alias("places"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column("text")):
                codes, bounds = shingle_sets(data, offsets, size)
                _, one = np.unique(batch.column("set_id").slice(first, last - first), return_index=True)
                part = [c.slice(first, last - first).take(pa.array(one)) for c in (batch.column("set_id"), batch.column("places"))]
                yield pa.RecordBatch.from_arrays([*part, pa.array([codes[bounds[i]:bounds[i + 1]].tobytes() for i in one], pa.binary())],
                                                 names=["set_id", "places", "codes"])

    wanted = keyed.withColumn("_id", F.coalesce("doc_id", F.lit(texts.NO_ID))).join(
        places, (F.col("_id") == F.col("one.id")) & (F.col("text_key").eqNullSafe(F.col("one.text_key"))))
    built = wanted.select("text", "set_id", "places").mapInArrow(
        rebuild, "set_id long, places array<struct<task:long,low:long,high:long>>, codes binary")

    def link(table: pa.Table) -> pa.Table:
        ids, one = np.unique(table.column("set_id").to_numpy(), return_index=True)
        codes = table.column("codes").take(pa.array(one)).to_pylist()
        group = _linked([np.frombuffer(x, np.uint64) for x in codes], percent)
        _, first = np.unique(group, return_index=True)
        root = ids[first][np.searchsorted(group[first], group)]
        return pa.table({"u": ids[ids != root], "v": root[ids != root]})

    links = (built.select("set_id", "codes", F.explode("places").alias("place")).select("set_id", "codes", "place.*")
             .groupBy("task", "low", "high").applyInArrow(link, "u long, v long"))
    linked = components(links)
    linked = linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
    smallest = sets.select("set_id", "one").join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "one", F.coalesce("root", "set_id").alias("root"))
    smallest = store(smallest)
    of_root = smallest.groupBy("root").agg(F.min("one").alias("best"))
    of_set = smallest.join(of_root, "root").select("set_id", "best")
    empty = F.col("n_shingles") == 0
    own = (F.coalesce("doc_id", F.lit(texts.NO_ID)) == F.col("best.id")) & F.col("text_key").eqNullSafe(F.col("best.text_key"))
    return held.drop("prefix").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.nullif("best.id", F.lit(texts.NO_ID))).alias("component_id"),
        (empty | own).alias("stays"), "text_key")


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each group of similar documents the one with the
    smallest id, and every document without words. If that row is repeated, its repetitions stay too."""
    stay = similar_documents(docs, size, percent).filter("stays").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("own_key"))
    return rows.join(stay, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left_semi").select("row.*")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the group of documents that share 85 per cent of their four-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"), size=4, percent=85).drop("text_key")
