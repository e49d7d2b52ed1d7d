"""Main text of web pages by the distribution of text over lines.

Each block of a page becomes a line; markup, and elements that never hold an article, leave
blank lines. Text lengths outside links are summed over a sliding window of lines. Where the sums
surge from nothing a part of the page begins, and where they dive to nothing it ends; the part with
the densest window is the article, with others as dense. All lines between surge and dive are kept,
short and linked ones too. Where a page has article elements, these are the parts, with a headline before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm.texts import read

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = {"article", "main"}
#: A link that fills one of these belongs to the text; elsewhere several in a row are a menu.
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p"}
#: A form that holds one of these is a wrapper around the page, not a part to fill in.
_PAGE_PARTS = set("h1 nav header footer aside".split())
#: Elements that hold no article text; a header counts only outside an article.
_OUTSIDE = set("nav footer aside form button dialog menu header".split())
#: Names in class, id or role that mark such parts of a page, alone or joined with each other.
_OUTSIDE_NAMES = set("""ad ads adv advert advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())


def _outside(attributes: str) -> bool:
    """Whether a class, id or role names a part without article text: ``sidebar`` or ``ad-banner``, but not ``has-sidebar``."""
    for found in _NAMED.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words and words <= _OUTSIDE_NAMES:
                return True
    return False


def _wrappers(parts: list[re.Match]) -> set[int]:
    """Numbers of the start tags whose elements hold the page's first article, or a main element, or of forms around a page."""
    opened: dict[str, list[int]] = {}
    found: set[int] = set()
    articles = 0
    for i, part in enumerate(parts):
        tag = (part["tag"] or "").lower()
        if not tag or tag in _VOID or tag in ("p", "li"):  # these two end where a block starts
            continue
        if part["end"]:
            if opened.get(tag):
                opened[tag].pop()
            continue
        if tag == "main" or tag == "article" and not articles:
            for starts in opened.values():
                for start in reversed(starts):
                    if start in found:
                        break
                    found.add(start)
        articles += tag in _ARTICLE
        if tag in _PAGE_PARTS:
            found.update(opened.get("form", ()))
        opened.setdefault(tag, []).append(i)
    return found


def _lines(html: str, window: int) -> tuple[list[str], list[int], list[int], list[str]]:
    """Lines of a page, their text lengths outside links, the number of the article that each is in, and the block's tag."""
    lines, lengths, inside, blocks = [], [], [], []
    text: list[str] = []
    plain, article, opened, articles, links, code = 0, 0, 0, 0, 0, 0
    skipped, depth, block = "", 0, ""

    def close(blanks: int = 0) -> None:
        nonlocal plain
        line = " ".join("".join(text).split())
        text.clear()
        if line:
            lines.append(line)
            lengths.append(plain)
            inside.append(article)
            blocks.append(block)
        for _ in range(blanks):
            lines.append("")
            lengths.append(0)
            inside.append(article)
            blocks.append("")
        plain = 0

    def add(piece: str) -> None:
        nonlocal plain
        if piece and not skipped:
            piece = unescape(piece)
            text.append(piece)
            if not links:
                plain += sum(map(len, piece.split()))

    at = 0
    parts = list(_PART.finditer(html))
    wrappers = _wrappers(parts)
    for number, part in enumerate(parts):
        add(html[at:part.start()])
        at = part.end()
        tag, end = (part["tag"] or "").lower(), bool(part["end"])
        if not tag:
            continue
        if skipped:
            if tag == skipped:
                depth += -1 if end else 1
            # An open paragraph or item ends where the next block starts.
            if not depth or skipped in ("p", "li") and not end and tag not in _INLINE | _VOID:
                skipped = ""
            else:
                continue
            if end:
                continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = max(0, links + (-1 if end else 1))
        elif tag in ("pre", "code"):
            code = max(0, code + (-1 if end else 1))
        if tag in _INLINE and not part["attributes"] or tag in _VOID:
            continue
        if not end:
            outside = tag in _OUTSIDE and not (tag == "header" and article) or not code and tag not in _ARTICLE | {"html", "body"} and _outside(part["attributes"])
            if outside and number not in wrappers:
                close(window)
                skipped, depth = tag, 1
                continue
        if tag in _INLINE:
            continue
        edge = tag in _ARTICLE
        close(window if edge and not (opened and not end) else 0)
        block = "" if end else tag
        if edge:
            opened = max(0, opened + (-1 if end else 1))
            if opened == 1 and not end:
                articles += 1
            article = articles if opened else 0
    add(html[at:])
    close()
    return lines, lengths, inside, blocks


def _parts(lines: list[str], lengths: list[int], inside: list[int], blocks: list[str], window: int) -> list[list[int]]:
    """Line numbers of each article element, or of each stretch from a surge to a dive if no article element has text."""
    found = [i for i, line in enumerate(lines) if line]
    if any(inside[i] for i, size in enumerate(lengths) if size) or not any(lengths):
        parts: dict[int, list[int]] = {}
        headline: list[int] = []
        for i in found:
            if inside[i]:
                parts.setdefault(inside[i], headline).append(i)
            headline = [*headline, i] if not inside[i] and blocks[i] in _HEADINGS else []
        return list(parts.values())
    # A linked headline or paragraph counts as text; other links don't.
    text = [max(lengths[i], blocks[i] in _PROSE) for i in found]
    stretches, surge = [], None
    for at in range(len(found) + 1):
        if surge is None and any(text[at:at + 1]):
            surge = at
        elif surge is not None and not any(text[at:at + window]):
            stretches.append(found[surge:at])
            surge = None
    return stretches


def main_text(html: str | None, window: int = 5, density: float = 0.5) -> str:
    """The article of one page; its blocks are joined by an empty line.

    White space inside a block becomes one space, and character references are decoded.
    A null or blank page, and one without text outside menus and the like, gives an empty text.
    """
    lines, lengths, inside, blocks = _lines(html or "", window)
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    parts = [(max(sums[i] for i in part), part) for part in _parts(lines, lengths, inside, blocks, window) if part]
    most = max((peak for peak, _ in parts), default=0)
    return "\n\n".join(lines[i] for peak, part in parts if peak >= density * most for i in part)


def extract_text(pages: DataFrame, html_col: str = "html", window: int = 5, density: float = 0.5) -> DataFrame:
    """Main text of every row as ``page_id``, ``url``, ``text``; repeated rows stay, an empty table gives no rows."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x.as_py(), window, density) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", F.col(html_col)).mapInArrow(extract, "page_id long, url string, text string")


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: its main text and how many characters that has."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
