"""Each operator against a brute-force version, over small invented texts with odd rows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangar.llm import exact_dedup, html, mixing, packing, quality, repeats, similar_sets, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, source string, score int, id long"


def _texts() -> list[tuple]:
    rng = random.Random(5)
    words = [rng.choice("bcdfg") + rng.choice("aeiouéß") + rng.choice("klmn") for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(30)
    out = [None, None, "", " \t\n", "x", "X", base, base, base.upper(), passage, "Ünï " * 40, "one two three"]
    for _ in range(25):
        copy = base.split()
        copy[rng.randrange(120)] = rng.choice(words)
        out += [" ".join(copy), prose(rng.randrange(1, 60)), f"{prose(20)}\n{passage}\n{passage} {prose(9)}"]
    out.append(prose(5000))
    rows = [(i, t, rng.choice(["en", None]), rng.choice("ab"), i, -i) for i, t in enumerate(out)]
    return rows + [rows[6], rows[6], (None, base, None, None, 0, 0), (7, "another text", "en", "a", 0, 0)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return (text or "").encode().lower().decode()


def test_one_row_of_each_text_stays(docs, rows, empty):
    groups = {}
    for r in rows:
        groups.setdefault(sha256(_lower(r[1]).encode()).hexdigest(), []).append(r[0])
    for counters in (1, 1000):
        got = exact_dedup.exact_duplicates(docs, counters=counters).collect()
        assert len(got) == len(rows)
        for r in got:
            ids = groups[r.text_sha256]
            assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter(list(groups))
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_components_equal_those_of_all_pairs(docs, rows, empty):
    sets = []
    for r in rows:
        w = _words(_lower(r[1]))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    want = Counter((r[0], len(sets[k]), least[group[k]]) for k, r in enumerate(rows))
    for task in (4_000_000, 500):  # the small one cuts groups into blocks
        got = similar_sets.similar_documents(docs, 4, 85, task_shingles=task).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert similar_sets.similar_documents(empty).count() == 0


@pytest.mark.parametrize("cut, window, split, join", [
    (repeats.drop_repeated_words, 13, _words, lambda w: " ".join(w).encode()),
    (repeats.drop_repeated_bytes, 50, lambda t: (t or "").encode(), bytes)])
def test_only_what_earlier_documents_hold_goes(docs, rows, empty, cut, window, split, join):
    last = 2**63
    texts = [(last if r[0] is None else r[0], split(r[1])) for r in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - window + 1):
            first[tuple(t[k:k + window])] = min(i, first.get(tuple(t[k:k + window]), last))
    want = Counter()
    for (i, t), r in zip(texts, rows):
        gone = {k + j for k in range(len(t) - window + 1) if first[tuple(t[k:k + window])] < i for j in range(window)}
        want[(r[0], len(t), len(gone), join([x for k, x in enumerate(t) if k not in gone]))] += 1
    got = cut(docs).collect()
    assert Counter((r.doc_id, r[1], r.n_removed, r.kept.encode() if isinstance(r.kept, str) else bytes(r.kept)) for r in got) == want
    assert cut(empty).count() == 0


def test_tokens_survive_packing(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    want = Counter((r[0], tuple(model.encode(r[1] or "", add_special_tokens=False).ids + [1])) for r in rows)
    pieces = packing.pack_documents(docs, path, length=256, shard_tokens=2000).collect()
    whole, sequences = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        whole.setdefault((p.doc_id, p.doc_tokens), Counter())[(p.start, np.frombuffer(p.ids, "<u4").tobytes())] += 1
    assert sum(p.length for p in pieces) == sum(len(t) * n for (_, t), n in want.items())
    for (doc_id, ids), _ in want.items():
        held = whole[(doc_id, len(ids))]
        raw = np.array(ids, "<u4").tobytes()
        assert any(raw[4 * a:4 * a + len(b)] == b for a, b in held)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_text_measures_equal_plain_counts(docs, rows, empty):
    def measure(text):
        w, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        twice = {i + j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(5)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)

    got = quality.judge_quality(docs).collect()
    assert Counter((r[0], *r[1:6]) for r in got) == Counter((r[0], *measure(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.judge_quality(empty).count() == 0


def test_sources_get_their_weights_and_no_document_is_lost(spark, docs, rows, empty):
    many = spark.createDataFrame([(i, f"word{i} more words", "en", "big" if i % 20 else "rare", 0, 0) for i in range(4000)], SCHEMA)
    got = mixing.mix_sources(many, target_entropy=0.6, repeats=3.0).groupBy("source", "mix_weight").count().collect()
    total = sum(r["count"] for r in got)
    assert all(abs(r["count"] / total - r.mix_weight) < 0.01 for r in got)
    used = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert set(used) == {r[0] for r in rows}
    assert mixing.mix_sources(empty).count() == 0


# Made-up pages for the test.
@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a>Menu</a></nav>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><div class='ad'>Buy now</div><article><h1>Title</h1><p>First\n <b>pa</b>ra.<br>More<p>Second</article><footer>End</footer>", "Title\n\nFirst para. More\n\nSecond"),
    ("<script>var a='</p>';</script><aside>Side text here</aside><main><p>Text</p><div id=comments><p>I disagree</p></div><p>Last</p></main>", "Text\n\nLast"),
    ("<div class='content has-sidebar'><article><p>Text</p></article></div>", "Text"),
    ("<div id=page class='no-comments'><p>Text</p><div class='ad-banner'>Buy</div></div>", "Text"),
    ("<form class=search><main><p>Text</p></main></form><div class=related><article><p>Another text</p></article></div>", "Text"),
    ("<article><h1><a href=/1>Title</a></h1><p>Text</p><p><a href=/2>Last</a></p></article>", "Title\n\nText\n\nLast"),
    ("<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About</a></ul><h1><a href=/1>Title</a></h1>"
     "<p>A long first paragraph of text</p><div class=ad>Buy now</div><p>The end</p><p><a href=/2>Last</a></p>",
     "Title\n\nA long first paragraph of text\n\nThe end\n\nLast"),
    ("<svg class='logo'/><article><p>Text</p></article>", "Text"),
    ("<form id=aspnet><header>Site</header><h1>Title</h1><p>Text</p></form>", "Title\n\nText"),
    ("<h1>Title</h1><article><p>Text</p></article>", "Title\n\nText"),
    ("<article><p>Text</p><pre><code>x = 1 <span class='token comment'># one</span></code></pre></article>", "Text\n\nx = 1 # one"),
    ("<div><p>A long first paragraph of text</p><ul><li><a href=a>one</a><li><a href=b>two</a><li><a href=c>three</a></ul><h2>End</h2><p>Short</p></div>",
     "A long first paragraph of text\n\none\n\ntwo\n\nthree\n\nEnd\n\nShort")])
def test_article_is_found(page, text):
    assert html.main_text(page) == text


def test_rules_come_before_reputation(spark):
    made_up = [(1, "http://A.example.net/en/x?q"), (2, "https://example.net/de/"), (3, "http://bad.example.com/1"), (4, "http://good.example.com/1"),
               (5, None), (6, "no address"), (7, "http://notexample.net")]
    judged = [("http://bad.example.com/", 1)] * 60 + [("http://good.example.com/", 0)] * 60 + [("http://x.org/", None)]
    got = urls.filter_urls(spark.createDataFrame(made_up, "page_id long, url string"), spark.createDataFrame(judged, "url string, bad int"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("bad.example.com", "/1", None, "block"), 4: ("good.example.com", "/1", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notexample.net", "", None, "allow")}


def test_hosts_of_badly_labelled_documents_are_blocked(spark):
    # Made-up addresses: a third of the documents of one host are bad, none of the others'.
    address = lambda i: f"http://{'poor' if i % 4 == 0 else f'fine{i % 4}'}.example.com/en/{i}" + ("", "/", ".html", "?page=2")[i // 4 % 4]
    pages = spark.createDataFrame([(i, address(i), "<p>Enough plain words to look like a good page.</p>") for i in range(1200)], "page_id long, url string, html string")
    labels = spark.createDataFrame([(i, int(i % 24 != 0), int(i % 24 == 4)) for i in range(1000)], "doc_id long, quality int, toxic int")
    judged = urls.page_outcomes(pages, labels)
    assert {r.page_id: r.bad for r in judged.collect()} == {i: int(i % 24 in (0, 4)) if i < 1000 else None for i in range(1200)}
    assert {r.page_id for r in urls.filter_urls(pages, judged).collect() if r.verdict == "block"} == set(range(0, 1200, 4))


def test_reputation_is_shrunk_within_the_registered_domain(spark):
    assert {r.h: r.d for r in spark.createDataFrame([("www.bank.co.uk",), ("a.b.example.org",), ("co.uk",), ("local",), ("",)], "h string")
            .select("h", urls.registered_domain("h").alias("d")).collect()} == {
        "www.bank.co.uk": "bank.co.uk", "a.b.example.org": "example.org", "co.uk": "co.uk", "local": "local", "": ""}
    # Made-up hosts: (bad, good) pages.
    hosts = {"www.bank.co.uk": (0, 3), "spam.evil.co.uk": (50, 5), "x.fine.org": (2, 90), "y.fine.org": (1, 60), "z.fine.org": (9, 30)}
    judged = spark.createDataFrame([(h, int(i < bad)) for h, (bad, good) in hosts.items() for i in range(bad + good)], "host string, bad int")
    got = {r.host: r for r in urls.host_reputation(judged).collect()}

    parts = {h: (h, *{"www.bank.co.uk": ("bank.co.uk", "co.uk"), "spam.evil.co.uk": ("evil.co.uk", "co.uk")}.get(h, ("fine.org", "org"))) for h in hosts}
    total = [sum(v[i] for v in hosts.values()) for i in (0, 1)]
    means = {None: (total[0] + 0.5) / (sum(total) + 1)}
    for level in (2, 1, 0):
        groups = {}
        for h, (bad, good) in hosts.items():
            g = groups.setdefault(parts[h][level], [0, 0, parts[h][level + 1] if level < 2 else None])
            g[0], g[1] = g[0] + bad, g[1] + bad + good
        noise = {k: means[up] * (1 - means[up]) for k, (_, _, up) in groups.items()}
        excess = sum((bad - n * means[up]) ** 2 - n * noise[k] for k, (bad, n, up) in groups.items())
        alike = min(0.5, max(1e-4, excess / sum(n * (n - 1) * noise[k] for k, (_, n, _) in groups.items())))
        pull = 1 / alike - 1
        means |= {k: (bad + means[up] * pull) / (n + pull) for k, (bad, n, up) in groups.items()}
    assert all(abs(got[h].rate - means[h]) < 1e-9 for h in hosts)

    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = judged.withColumn("url", F.concat(F.lit("http://"), "host", F.lit("/"))).select("url", "bad")
    blocked = {r.host for r in urls.filter_urls(pages, outcomes, rules=urls.RULES[1:3]).collect() if r.verdict == "block"}
    assert blocked == {"spam.evil.co.uk"}


def test_rows_may_have_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "uses", "mix_weight", "_id", "_digest", "_key", "row", "cells", "id", "kept", "copies"]
    docs = spark.createDataFrame([(i, f"text {i % 3}", "web", *[i] * 10) for i in range(6)], ", ".join(
        f"{n} {'string' if n in ('text', 'source') else 'long'}" for n in names))
    for stage in (exact_dedup.drop_exact_duplicates, similar_sets.keep_one_of_similar):
        kept = stage(docs)
        assert kept.columns == names and kept.count() == 3 and all(r.uses == r.doc_id for r in kept.collect())
    assert mixing.mix_sources(docs).columns == [n for n in names if n != "mix_weight"] + ["mix_pass", "mix_weight", "mix_block", "mix_order"]


def test_signs_of_the_tokenizer_in_a_text_are_its_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    held = ["one <|endoftext|> two", "x<|startoftext|>", "<|endoftext|>", "no < | sign|>", None]
    model = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in packing.tokenize(docs, path).collect()}
    assert got == {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(held)}


def test_insults_are_learned_for_held_out_texts(spark, empty):
    # Invented insults in invented prose.
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
    make = lambda bad: " ".join(rng.choice(words) for _ in range(90)) + (" zorkish zorkling" if bad else "") + " " + rng.choice(words)
    network = toxicity.train([(make(i % 2), i % 2) for i in range(200)], steps=60)
    held_out = [(i, make(i % 2), None, None, 0, 0) for i in range(40)] + [(40, None, None, None, 0, 0), (41, "", None, None, 0, 0)]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(held_out, SCHEMA), network).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(40)]) >= 0.95 and got[40] == got[41]
    assert toxicity.score_toxicity(empty, network).count() == 0


def test_share_of_toxic_texts_is_that_of_the_labelled_documents(spark):
    made_up = spark.createDataFrame([(i, f"text {i}", None, None, 0, 0) for i in range(8)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(4)] + [(i, 0) for i in range(100, 140)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(made_up, toxicity.fit(made_up, labels)).collect()
    assert all(abs(r.score - 0.9) < 1e-3 for r in scores)
