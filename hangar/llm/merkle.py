"""Manifest of a table: a Merkle tree over its rows, kept as an append log, with a proof for every row.

Rows are leaves in a stated order. Groups of ``2 ** height`` neighbouring leaves are built each by
its own task, which writes the tree's nodes in the order in which they are complete: a node follows
the subtrees below it (postorder). The tops of these logs are the leaves of the next tier, until one
log holds the root. A subtree of height h has ``2 ** (h + 1) - 1`` nodes, so the place of any node
follows from its number alone, and a proof reads its siblings straight from the logs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.ranges import running_totals
from hangar.llm.texts import store

#: Levels that one task builds, here logs of 2,047 digests.
HEIGHT = 10


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of one tree in the order of their completion; nodes without a neighbour are hashed alone."""
    log: list[str] = []
    waiting: list[tuple[int, str]] = []  # complete subtrees without a right neighbour as yet
    for node in leaves:
        height = 0
        log.append(node)
        while waiting and waiting[-1][0] == height:
            node = _parent(waiting.pop()[1], node)
            height += 1
            log.append(node)
        waiting.append((height, node))
    height, node = waiting.pop()
    while height < levels:
        node = _parent(waiting.pop()[1], node) if waiting and waiting[-1][0] == height else _parent(node)
        height += 1
        log.append(node)
    return log


def _builder(height: int):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        # A tree's only log ends at its root; any other one has the full height.
        levels = height if first["block"] else (len(rows) - 1).bit_length()
        log = append_log(rows.sort_values("at")["digest"].tolist(), levels)
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "leaves": [len(rows)], "levels": [levels],
                             "log": [[bytes.fromhex(node) for node in log]], "top": [log[-1]]})

    return build


def _steps(height: int) -> Column:
    """The part of a proof that one log gives: from each level below its top, on which side the sibling is, and its digest.

    ``at`` is the leaf's number in the log and ``leaves`` how many it has. If a sibling is complete, its last
    leaf is ``stop - 1``, and ``2 * (stop - 1) - bit_count(stop - 1)`` nodes come before that leaf, then h on the way
    up. Nodes that never become complete follow all others, the lowest first. Where a node at the right edge has
    no sibling, the digest is NULL. Levels are written out one by one, so that no row has to carry a copy of the log.
    """
    at, leaves = F.col("at"), F.col("leaves")
    before = 2 * leaves - F.bit_count(leaves) - F.bit_count(leaves.bitwiseAND(-leaves) - 1) - 1
    steps = []
    for h in range(height):
        start = F.shiftleft(F.shiftright(at, h).bitwiseXOR(F.lit(1)), h)
        last = start + ((1 << h) - 1)
        place = F.when(last < leaves, 2 * last - F.bit_count(last)).otherwise(before) + h
        digest = F.when(start < leaves, F.lower(F.hex(F.get("log", place.cast("int")))))
        steps.append(F.struct((F.shiftright(at, h) % 2 == 1).alias("left"), digest.alias("digest")))
    return F.slice(F.array(*steps), F.lit(1), F.col("levels"))


def _tiers(nodes: DataFrame, height: int) -> Iterator[DataFrame]:
    """Logs of all trees, tier by tier; ``nodes`` holds ``tree``, ``number`` and ``digest``."""
    last = nodes.agg(F.max("number")).first()[0]
    while last is not None:
        placed = nodes.select("tree", F.shiftright("number", height).alias("block"), (F.col("number") % (1 << height)).alias("at"), "digest")
        logs = store(placed.groupBy("tree", "block").applyInPandas(
            _builder(height), "tree string, block long, leaves long, levels int, log array<binary>, top string"))
        yield logs
        nodes, last = logs.select("tree", F.col("block").alias("number"), F.col("top").alias("digest")), last >> height or None


def prove(rows: DataFrame, tree: str | None, order: list[str], digest: str = "leaf",
          height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """Build one Merkle tree per value of ``tree`` (NULL is one; None: a single tree) over ``rows`` by ``order``.

    ``order`` ascends, NULL first. ``digest`` names the column with the rows' digests; it also settles
    ties in ``order``, so repeated rows are leaves of their own. Returns the rows with ``proof`` (steps from
    leaf to root, each with ``left`` and ``digest``), and the roots as ``tree`` and ``top``. Without rows both are empty.
    """
    names = [c for c in rows.columns if c != "proof"]
    within = F.col(tree).cast("string") if tree else F.lit("")
    # The caller's columns travel in one struct, so that they may have any names.
    kept = rows.select(F.struct(*names).alias("row"), within.alias("tree"), F.col(digest).alias("digest"),
                       *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    by = [F.col(f"order_{i}").asc_nulls_first() for i in range(len(order))] + [F.col("digest")]
    numbered = running_totals(kept, ["tree"], by, {"number": F.lit(1)}).withColumn("number", F.col("number").cast("long") - 1)
    proved = numbered.select("row", "tree", "number", F.array().cast("array<struct<left:boolean,digest:string>>").alias("proof"))
    roots = numbered.select("tree", F.col("digest").alias("top"))
    for logs in _tiers(numbered, height):
        found = logs.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "leaves", "levels", "log")
        proved = proved.withColumns({"block": F.shiftright("number", height), "at": F.col("number") % (1 << height)}).join(
            found, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).select(
            "row", "tree", F.col("block").alias("number"), F.concat("proof", _steps(height)).alias("proof"))
        roots = logs.select("tree", "top")
    return proved.select("row.*", "proof"), roots


def fold(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest leads to by its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(F.coalesce(step["digest"], F.lit("")), node))
        .otherwise(F.concat(node, F.coalesce(step["digest"], F.lit("")))), 256))


def manifest(rows: DataFrame, tree: str, order: list[str], digest: str = "leaf", height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (of their ``tree``), ``root`` (over all subroots, by tree) and ``proof`` up to the root.

    A row is unchanged when ``fold`` of its digest by ``proof`` gives ``root``. Columns of these three
    names are replaced. See ``prove`` for NULLs, ties and empty tables.
    """
    proved, subroots = prove(rows, tree, order, digest, height)
    upper, top = prove(subroots, None, ["tree"], "top", height)
    root = top.first()
    found = upper.select(F.col("tree").alias("_tree"), F.col("top").alias("_subroot"), F.col("proof").alias("_upper"))
    joined = proved.join(found, F.col(tree).cast("string").eqNullSafe(F.col("_tree")))
    return joined.select(*[c for c in rows.columns if c not in ("subroot", "root", "proof")], F.col("_subroot").alias("subroot"),
                         F.lit(root and root["top"]).cast("string").alias("root"), F.concat("proof", "_upper").alias("proof"))
