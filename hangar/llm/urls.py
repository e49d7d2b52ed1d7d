"""URL filter: fixed rules first, then the reputation of the page's host.

A host with few judged pages says little by itself. Its rate of bad pages is
therefore shrunk towards its registered domain's, that towards its suffix's, and
that towards the overall rate. How strongly is estimated from the data: the more
the hosts of a domain differ beyond chance, the weaker the pull (beta-binomial
model, moments). A page is blocked only when the lower bound of its host's rate
is above the overall rate by a margin, so hosts with little evidence are let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm.texts import lower_ascii, read, store

#: Below a country's ending these are endings like it, under which anyone may register a name.
SHARED_ENDINGS = "ac co com edu gob gov go mil ne net nom or org sch".split()
#: (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def with_host(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` of a URL; both are empty for a null URL or one without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url_col, pattern, 1), F.lit(""))
    return pages.withColumns({"host": lower_ascii(part(r"(?s)^.*?://([^/?#]*)")), "path": part(r"(?s)^.*?://[^/?#]*([^?#]*)")})


def registered_domain(host: Column | str) -> Column:
    """The name that an owner registered, such as ``bank.co.uk``; of a host without a dot, the host."""
    ending = rf"(?:(?:{'|'.join(SHARED_ENDINGS)})\.[a-z]{{2}}|[^.]+)"
    return F.coalesce(F.nullif(F.regexp_extract(host, rf"([^.]+\.{ending})\.?$", 1), F.lit("")), F.col(host) if isinstance(host, str) else host)


def rule_for(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` (or a parent of it) and ``path``, as a struct of rule and verdict."""
    found = []
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found.append(F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label pages by their documents: ``bad`` is 1 for text of low quality or toxic text, else 0.

    A path ends in the number of the page's document, maybe with a file ending or a slash behind it.
    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic``. Pages whose document has no label get null.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.greatest(1 - F.col("quality"), F.col("toxic"))).alias("bad"))
    number = F.regexp_extract("path", r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")
    return with_host(pages.select("page_id", "url")).withColumn("doc_id", number).join(known, "doc_id", "left").select("page_id", "url", "bad")


def _pull(children: DataFrame) -> Column:
    """How many judged pages the parent's rate counts for, from the children's ``n``, ``bad`` and parent rate ``mean``."""
    noise = F.col("mean") * (1 - F.col("mean"))
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - F.col("n") * noise)
    alike = F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * noise))
    alike = F.greatest(F.lit(1e-4), F.least(F.lit(0.5), F.coalesce(alike, F.lit(0.5))))
    return children.select(1 / alike - 1).scalar()


def host_reputation(judged: DataFrame, bound: float = 2.0) -> DataFrame:
    """Rate of bad pages of every host with its lower bound: mean less ``bound`` standard deviations.

    ``judged`` has ``host`` and ``bad`` (1, 0, or null for a page without a label). The suffix is what
    follows the first label of the ``registered_domain``. Returns one row per host: ``host``, ``n`` judged pages,
    ``bad`` ones among them, ``rate``, ``least_rate``, and ``overall``, the rate of all judged pages.
    """
    hosts = store(judged.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                  .withColumn("domain", registered_domain("host"))
                  .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")))
    totals = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    parents = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + ([above] if above else [])
        group = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        group = group.withColumn("mean", totals.select("mean").scalar()) if parents is None else group.join(parents, above)
        pull = _pull(group)
        a, b = F.col("bad") + F.col("mean") * pull, F.col("n") - F.col("bad") + (1 - F.col("mean")) * pull
        group = group.select(*keys, "n", "bad", a.alias("a"), b.alias("b"))
        parents = group.select(level, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"))
    weight = F.col("a") + F.col("b")
    rate = F.col("a") / weight
    return group.select("host", "n", "bad", rate.alias("rate"), (rate - bound * F.sqrt(rate * (1 - rate) / (weight + 1))).alias("least_rate"),
                        totals.select("mean").scalar().alias("overall"))


def filter_urls(pages: DataFrame, judged: DataFrame, rules: list[tuple[str, str, str]] = RULES, margin: float = 0.05) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host's reputation.

    ``judged`` has ``url`` and ``bad``. A host is blocked if even the lower bound of its rate of bad pages
    is more than ``margin`` above the overall rate, but never if all its judged pages are good. Pages without a host share the empty host; a host without
    judged pages has its domain's rate. Repeated rows are judged alike; an empty table gives no rows.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``.
    """
    reputation = host_reputation(with_host(judged)).filter(
        (F.col("least_rate") > F.col("overall") + margin) & ((F.col("n") == 0) | (F.col("bad") > 0))).select(F.col("host").alias("_bad_host"))
    found = with_host(pages.select("page_id", "url")).withColumn("_rule", rule_for(rules))
    return found.join(reputation, F.col("host") == F.col("_bad_host"), "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def allowed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: its host and path, the rule that fits it, and whether it may be used."""
    pages = read(spark, data_dir, "pages")
    return filter_urls(pages, page_outcomes(pages, read(spark, data_dir, "labels")))
