"""Passages that earlier documents hold too.

A window of a fixed number of tokens is removed where the same window also starts in a document
with a smaller id. Comparing every window would shuffle many times the corpus, so windows are
first grouped by the smallest code among the short runs of tokens in them: neighbouring windows
mostly share it, and equal windows always do. Around its place a longer run is cut out of the window,
on the side where the window has room. Only windows whose longer run occurs in another document are compared: each is
a suffix of its stretch of text. Suffixes of words meet in tasks by the hash of the smallest run and grow suffix trees there;
suffixes of bytes are dealt by ranges of that run's leading bytes and sorted into a suffix array. What one task already knows, it does not ask again: of equal passages in a
batch of documents only one is sent on, so a passage that a third of all documents hold makes as
many rows as there are batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import texts
from hangar.llm.suffixes import changes, eights, repeats_in_array, repeats_in_trees
from hangar.llm.texts import NO_ID, parts_for, read

_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
#: Runs and windows are described so many at a time, which a processor's cache can hold. No window may be longer.
_BLOCK = 32_768


class Units(NamedTuple):
    """What a window consists of: a code for each token of some rows and each row's first token, from
    their bytes and offsets; tokens in a window; tokens in the short runs that group windows."""

    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int
    run: int


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.words(data, offsets)[2:]


def _byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.BYTE_CODES[data], offsets


def _runs(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` tokens, from those of runs of 1, 2, 4, ... tokens."""
    size = max(0, len(codes) - n + 1)
    if size > _BLOCK:
        return np.concatenate([_runs(codes[first:first + _BLOCK + n - 1], n) for first in range(0, size, _BLOCK)])
    out, done, width, factor = np.zeros(size, np.uint64), 0, 1, _BASE
    while n >> width.bit_length() - 1:
        if n & width:
            out = out * np.uint64(factor) + codes[done:done + size]
            done += width
        codes = codes[:-width] * np.uint64(factor) + codes[width:] if len(codes) > width else codes[:0]
        width, factor = 2 * width, factor * factor & _MASK
    return texts.mix(out)


def _least(codes: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each ``n`` neighbouring codes, with the first place where it stands as its last 16 bits."""
    size, width = max(0, len(codes) - n + 1), 1
    codes = codes & ~np.uint64(0xFFFF) | np.arange(len(codes), dtype=np.uint64)
    while 2 * width <= n:
        codes = np.minimum(codes[:-width], codes[width:])
        width *= 2
    return np.minimum(codes[:size], codes[n - width:n - width + size])


def _windows(units: Units, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Token codes, each row's first token, and for each window within a row: its start, its row, where its smallest run
    stands, that run, and the longer run around it."""
    codes, firsts = units.split(data, offsets)
    count = np.maximum(0, np.diff(firsts) - units.window + 1)
    row = np.repeat(np.arange(len(count)), count)
    at = _ranges(firsts[:-1], count)
    # Whichever side of the smallest run has more room in the window has at least this much.
    room = (units.window - units.run + 1) // 2
    size = max(0, len(codes) - units.window + 1)
    place, key, longer = np.empty(size, np.int64), np.empty(size, np.uint64), np.empty(size, np.uint64)
    for first in range(0, size, _BLOCK):
        last = min(size, first + _BLOCK)
        part = codes[first:last + units.window - 1]
        least = _least(_runs(part, units.run), units.window - units.run + 1)
        where = (least & np.uint64(0xFFFF)).view(np.int64)
        around = _runs(part, units.run + room)[where - room * (where - np.arange(last - first) >= room)]
        place[first:last], key[first:last], longer[first:last] = where + first, least >> np.uint64(16), around >> np.uint64(16)
    return codes, firsts, at, row, place[at], key[at], longer[at]


def _ends_of_groups(key: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest and largest id among equal keys for each entry, and which entries are the first of either."""
    order = np.lexsort((ids, key))
    new = np.flatnonzero(changes(key[order]))
    group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    last = np.append(new[1:], len(order))[:len(new)] - 1
    least, most, edge = np.empty_like(ids), np.empty_like(ids), np.zeros(len(ids), bool)
    least[order], most[order] = ids[order][new][group], ids[order][last][group]
    edge[order[new]] = edge[order[last]] = True
    return least, most, edge


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range behind the other."""
    return np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)


def _addressed(parts: int, code: np.ndarray, *columns: np.ndarray, content: tuple[np.ndarray, ...] | None = None) -> pa.RecordBatch:
    """One row for each task that ``code`` deals entries to, with their values as binary: far smaller than a row for each.

    First come the first bytes of all values, then all second ones, and so on, so that bytes that are mostly zero
    compress to nothing. The first column is kept as differences and best sorted. ``content`` is an array and each
    entry's begin and size in it.
    """
    part = ((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    new = np.flatnonzero(changes(part[order]))
    entries = [order[a:b] for a, b in zip(new, np.append(new[1:], len(order)))]
    planes = lambda values: values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    out = [[planes(np.diff(columns[0][x], prepend=columns[0].dtype.type(0))) for x in entries]]
    out += [[planes(c[x]) for x in entries] for c in columns[1:]]
    if content:
        data, begin, size = content
        out.append([planes(data[_ranges(begin[x], size[x])]) for x in entries])
    return pa.RecordBatch.from_arrays([pa.array(part[order[new]]), *(pa.array(c, pa.binary()) for c in out)],
                                      names=["part", *(f"c{i}" for i in range(len(out)))])


def _received(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """The values of all entries that were dealt to a task, column by column."""
    found = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for i, (kind, column) in enumerate(zip(kinds, batch.columns[1:])):
            for raw in column.to_pylist():
                values = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]
                found[i].append(values if i else np.cumsum(values, dtype=kind))
    return [np.concatenate(x) for x in found]


def _dealt(df: DataFrame, ask: Callable, columns: int) -> DataFrame:
    """What ``ask`` addresses to tasks, at these tasks."""
    schema = ", ".join(["part long", *(f"c{i} binary" for i in range(columns))])
    return df.mapInArrow(ask, schema).repartitionById(parts_for(df), F.col("part").cast("int"))


def _packed(ids: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """One row for each id, with its values (rows of a 2-D array) as binary. Equal ids stand together."""
    new = np.flatnonzero(changes(ids))
    raw = np.ascontiguousarray(values)
    bounds = np.append(new, len(ids)).astype(np.int64) * raw.itemsize * raw.shape[1]
    packed = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), packed.cast(pa.binary())], names=["id", name])


def _unpacked(column: pa.Array, width: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The row and the values of each entry in packed values; null has none."""
    rows = [x or b"" for x in column.to_pylist()]
    values = np.frombuffer(b"".join(rows), kind).reshape(-1, width)
    return np.repeat(np.arange(len(rows)), [len(x) // (width * values.itemsize) for x in rows]), values


def _meeting_keys(docs: DataFrame, units: Units) -> DataFrame:
    """For each ``id`` the longer runs (``keys``, their last 32 bits) that documents with other ids have too."""
    parts = parts_for(docs)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for first, last, data, offsets in texts.slices(batch.column("text")):
                *_, row, _, _, key = _windows(units, data, offsets)
                new = changes(row, key)
                found.append((key[new], batch.column("id").slice(first, last - first).to_numpy()[row[new]]))
            key, ids = (np.concatenate(x) for x in zip(*found))
            once = np.lexsort((ids, key))
            once = once[changes(key[once], ids[once])]
            key, ids = key[once], ids[once]
            least, most, edge = _ends_of_groups(key, ids)
            # The first and the last id of a group ask for it. The others are settled and may travel to any task.
            settled = (least != most) & ~edge
            yield _addressed(parts, np.where(settled, texts.mix(key ^ ids.view(np.uint64)), key << np.uint64(16)), key, ids, settled)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, settled = _received(batches, np.uint64, np.int64, bool)
        least, most, _ = _ends_of_groups(key, ids)
        shared = np.flatnonzero(settled | (least != most))
        shared = shared[np.argsort(ids[shared], kind="stable")]
        yield _addressed(parts, texts.mix(ids[shared].view(np.uint64)), ids[shared], key[shared].astype(np.uint32))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, key = _received(batches, np.int64, np.uint32)
        order = np.argsort(ids, kind="stable")
        yield _packed(ids[order], key[order][:, None], "keys")

    return _dealt(_dealt(docs.select("id", "text"), ask, 3), answer, 2).mapInArrow(gather, "id long, keys binary")


def _leading(units: Units, data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first bytes of the smallest runs at some places, as numbers that sort like them."""
    return eights(data)[places].astype(np.uint64) >> np.uint64(max(1, 64 - 8 * units.run))


def _splitters(docs: DataFrame, units: Units, share: float = 0.01) -> np.ndarray:
    """Leading bytes that cut the smallest runs into one range for each task, from a ``share`` of the documents."""
    parts = parts_for(docs)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in texts.slices(batch.column("text")):
                _, _, _, row, place, _, _ = _windows(units, data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(_leading(units, data, place[changes(row, place)]).view(np.int64))], names=["lead"])

    cuts = [i / parts for i in range(1, parts)] or [0.5]
    found = docs.select("text").sample(share, seed=1).mapInArrow(lead, "lead long").agg(F.percentile_approx("lead", cuts)).first()[0]
    return np.array(found or [], np.uint64)[:parts - 1]


def _earlier_windows(docs: DataFrame, units: Units, splitters: np.ndarray | None) -> DataFrame:
    """For each ``id`` the stretches of tokens (``spans``) that documents with smaller ids have too.

    ``splitters`` are needed for bytes only.
    """
    parts = parts_for(docs)
    in_bytes = units.split is _byte_units
    content_kind = np.uint8 if in_bytes else np.uint64

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column("text")):
                codes, firsts, at, row, place, key, longer = _windows(units, data, offsets)
                owner, keys = _unpacked(batch.column("keys").slice(first, last - first), 1, np.uint32)
                mark = lambda k, r: texts.mix(k.astype(np.uint32) ^ texts.mix(r.astype(np.uint64) + np.uint64(1)))
                new = changes(row, longer)
                meets = np.isin(mark(longer[new], row[new]), mark(keys[:, 0], owner))[np.cumsum(new) - 1]
                begin = np.flatnonzero(changes(row, key, meets))
                count = np.diff(np.append(begin, len(at)))
                begin, count = begin[meets[begin]], count[meets[begin]]
                if not len(begin):
                    continue
                window = _runs(codes, units.window)[_ranges(at[begin], count)]
                total = np.add.reduceat(texts.mix(window + _ranges(np.zeros_like(count), count).astype(np.uint64)), np.cumsum(count) - count)
                ids, text_keys = (batch.column(c).slice(first, last - first).to_numpy()[row[begin]] for c in ("id", "text_key"))
                least, _, _ = _ends_of_groups(total, ids)
                known = ids > least
                size = np.where(known, 0, count + units.window - 1)
                if in_bytes:
                    part = np.searchsorted(splitters, _leading(units, data, place[begin]), "right").astype(np.uint64)
                    meet = ((part << np.uint64(32)) + np.uint64(parts - 1)) // np.uint64(parts) << np.uint64(32)
                else:
                    meet = texts.mix(key[begin])
                yield _addressed(parts, np.where(known, texts.mix(total + ids.view(np.uint64)), meet), ids, text_keys, at[begin] - firsts[row[begin]],
                                 count, known, content=(data if in_bytes else codes >> np.uint64(16), at[begin], size))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *columns, known, content = _received(batches, *[np.int64] * 4, bool, content_kind)
        ids, text_key, start, count = (c[~known] for c in columns)
        size, first = count - 1 + units.window, np.cumsum(count) - count
        repeated = repeats_in_array if in_bytes else repeats_in_trees
        hit = np.flatnonzero(repeated(content, _ranges(np.cumsum(size) - size, count), np.repeat(ids, count), units.window))
        owner = np.searchsorted(first, hit, "right") - 1
        new = np.flatnonzero(changes(owner, hit - np.arange(len(hit))))
        last = np.append(new[1:], len(hit))[:len(new)] - 1
        who = owner[new]
        begin = start[who] - first[who]
        found = (ids[who], text_key[who], begin + hit[new], begin + hit[last] + units.window)
        ids, text_key, start, count = (c[known] for c in columns)
        yield send_spans(*(np.append(a, b) for a, b in zip(found, (ids, text_key, start, start + count - 1 + units.window))))

    def send_spans(ids: np.ndarray, text_key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        spans = _joined(ids, text_key, begin, end)
        return _addressed(parts, texts.mix(spans[0].view(np.uint64)), *spans)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, *spans = _joined(*_received(batches, *[np.int64] * 4))
        yield _packed(ids, np.stack(spans, axis=1), "spans")

    return _dealt(_dealt(docs, ask, 6), answer, 4).mapInArrow(gather, "id long, spans binary")


def _joined(ids: np.ndarray, text_key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order of id, text and begin; those that touch or overlap become one."""
    order = np.lexsort((begin, text_key, ids))
    ids, text_key, begin, end = ids[order], text_key[order], begin[order], end[order]
    text = np.cumsum(changes(ids, text_key)) << 36  # beyond any place in a text
    reach = np.maximum.accumulate(end + text)
    new = np.ones(len(ids), bool)
    new[1:] = (begin + text)[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return ids[at], text_key[at], begin[at], (reach - text)[np.append(at[1:], len(ids))[:len(at)] - 1]


def _removed(units: Units, batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of a batch: first and last row, bytes, offsets, each row's first token, and which tokens go."""
    owner, spans = _unpacked(batch.column("spans"), 3, np.int64)
    text_key, begin, end = spans.T
    own = text_key == batch.column("text_key").to_numpy()[owner]
    owner, begin, end = owner[own], begin[own], end[own]
    for first, last, data, offsets in texts.slices(batch.column("text")):
        firsts = units.split(data, offsets)[1]
        a, b = np.searchsorted(owner, (first, last))
        change = np.zeros(int(firsts[-1]) + 1, np.int64)
        np.add.at(change, firsts[owner[a:b] - first] + begin[a:b], 1)
        np.add.at(change, firsts[owner[a:b] - first] + end[a:b], -1)
        yield first, last, data, offsets, firsts, np.cumsum(change[:-1]) > 0


def _with_spans(docs: DataFrame, units: Units) -> DataFrame:
    """Each row's ``doc_id``, ``text``, ``text_key`` and ``spans`` (null if nothing repeats)."""
    # Both joins need the same columns, so the texts are shuffled once.
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").bitwiseAND(F.lit(2**32 - 1)).alias("text_key"))
    asking = keyed.join(_meeting_keys(keyed, units), "id").select("id", "text_key", "text", "keys")
    spans = _earlier_windows(asking, units, _splitters(keyed, units) if units.split is _byte_units else None)
    return keyed.join(spans, "id", "left").select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "text_key", "spans")


def drop_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove words covered by ``window`` words that also follow each other in a document with a smaller id.

    Words end at white space and keep their case. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    other words joined by one space. Null and blank texts have no words; a null id is larger than all others;
    rows with one id remove nothing from each other; an empty table gives no rows. A window has at most 32,768 tokens.
    """
    units = Units(_word_units, window, min(4, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets, firsts, gone in _removed(units, batch):
                starts, ends, _, _ = texts.words(data, offsets)
                # Keep the bytes of the words that stay, each with one space behind it but for a row's last.
                stay = np.flatnonzero(~gone)
                size = ends[stay] - starts[stay] + 1
                stops = np.cumsum(size)
                index = np.arange(int(size.sum())) - np.repeat(stops - size, size) + np.repeat(starts[stay], size)
                out = np.append(data, np.uint8(32))[index]
                out[stops - 1] = 32
                bounds = np.append(0, stops)[np.searchsorted(stay, firsts)]
                raw = out.tobytes()
                kept = [raw[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(np.diff(firsts), pa.int64()),
                                                  pa.array(texts.per_row(gone, firsts), pa.int64()), pa.array(kept, pa.string())],
                                                 names=["doc_id", "n_words", "n_removed", "kept"])

    return _with_spans(docs, units).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def drop_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove bytes covered by ``window`` bytes that also stand in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the other bytes as
    binary, since a cut can fall inside a character. A null text is empty; a null id is larger than all others;
    rows with one id remove nothing from each other; an empty table gives no rows. A window has at most 32,768 tokens.
    """
    units = Units(_byte_units, window, min(12, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets, firsts, gone in _removed(units, batch):
                row = texts.row_of(firsts)
                spans = np.bincount(row[gone & changes(gone, row)], minlength=last - first)
                stay = data[~gone].tobytes()
                left = np.append(0, np.cumsum(~gone))[offsets].tolist()
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(np.diff(firsts), pa.int64()),
                                                  pa.array(texts.per_row(gone, firsts), pa.int64()), pa.array(spans, pa.int64()),
                                                  pa.array([stay[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary())],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _with_spans(docs, units).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _with_digest(kept: DataFrame) -> DataFrame:
    return kept.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many words go because an earlier document has them, and a digest of the rest."""
    return _with_digest(drop_repeated_words(read(spark, data_dir, "documents")))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many bytes go because an earlier document has them, and a digest of the rest."""
    return _with_digest(drop_repeated_bytes(read(spark, data_dir, "documents")))
