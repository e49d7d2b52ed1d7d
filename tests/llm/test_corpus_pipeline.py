"""Stages of the corpus pipeline, one after the other, over small invented texts."""

import random
import re

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, text_key long, prefix string"


def _texts() -> list[str | None]:
    rng = random.Random(11)
    words = [a + b + c for a in "bcdf" for b in "aeiou" for c in "kln"]
    base = [rng.choice(words) for _ in range(150)]
    out = [None, "", " \n", "one two", "ONE two", " ".join(base), " ".join(base).upper()]
    for changes in (1, 1, 2, 3, 4, 8):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(150)] = "changed"
        out.append(" ".join(copy))
    return out + [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 40, 90, 4000)]


def _shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_one_document_of_each_group_of_copies_stays(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, None, "web", i, "own") for i, t in enumerate(texts)] + [(5, texts[5], None, "web", 5, "own")], SCHEMA)
    single = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = {r.doc_id: r.text for r in single.collect()}
    assert single.count() == len(left) == len({(t or "").lower() for t in texts})

    sets = {i: _shingles(t) for i, t in left.items()}
    group = {i: i for i in left}
    for a in sorted(left):
        for b in sorted(left):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(left)

    kept = corpus_pipeline.drop_near_copies(spark, single, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((i, left[i] or "") for i in set(group.values()))


def test_stages_accept_a_table_without_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, nothing, "").count() == 0
