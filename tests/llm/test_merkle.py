"""The manifest against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hangar.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([_hash(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


@pytest.mark.parametrize("height", [1, 2, 10])  # low logs put small trees on several tiers
def test_proofs_lead_to_the_root_of_a_plain_tree(spark, height):
    sizes = {None: 1, "": 2, "de": 7, "en": 13, "ß": 16}
    rows = [(i, lang, f"text {i}", -i, "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "en", "text 3", -3, "x"), (None, "en", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, number int, tree string").repartition(3)
    leaf = merkle.row_digest("doc_id", "text")
    got = merkle.manifest(docs.withColumn("leaf", leaf), "lang", ["doc_id"], height=height).withColumn("folded", merkle.fold("leaf", "proof")).collect()
    assert len(got) == len(rows)

    def digest(r):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])])

    langs = sorted(sizes, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: _levels([d for _, d in sorted((-1 if r[0] is None else r[0], digest(r)) for r in rows if r[1] == lang)])
             for lang in langs}
    root = _levels([trees[lang][-1][0] for lang in langs])[-1][0]
    assert {r.leaf for r in got} == {digest(r) for r in rows}
    assert all(r.folded == r.root == root and r.subroot == trees[r.lang][-1][0] for r in got)
    tampered = spark.createDataFrame(got).withColumn("folded", merkle.fold(F.sha2("leaf", 256), "proof"))
    assert tampered.filter("folded = root").count() == 0


def test_log_lists_nodes_in_order_of_completion():
    a, b, c = "a", "b", "c"
    ab = _hash(a, b)
    assert merkle.append_log([a, b, c], 2) == [a, b, ab, c, _hash(c), _hash(ab, _hash(c))]
    assert merkle.append_log([a], 0) == [a]


def test_no_rows_no_roots(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.manifest(none, "lang", ["doc_id"]).count() == 0


def test_rows_get_their_proofs_without_a_copy_of_the_log(spark):
    rows = spark.createDataFrame([(i, f"{i:064x}") for i in range(5)], "doc_id long, leaf string")
    proved, _ = merkle.prove(rows, None, ["doc_id"])
    # Functions with a lambda run outside generated code, where every joined row is written out with all its columns.
    assert "lambdafunction" not in proved._jdf.queryExecution().optimizedPlan().toString()
