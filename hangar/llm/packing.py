"""Pack documents into training sequences of one length, next to documents of like wording.

Documents are dealt to tasks by their rarest token, so that like ones meet. Each task
takes them in shards of bounded size and builds an inverted index of a shard with BM25 weights,
whose document frequencies are those of the whole corpus; tokens that half of all documents hold weigh nothing. A seed document opens a sequence;
the unused documents that match it best fill it. The one that no longer fits is cut, and its
rest opens the next sequence. What is left at the end of a task becomes sequences whose
lengths are powers of two, so none needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import texts
from hangar.llm.texts import parts_for, read, store

#: Words whose tokens a Python worker remembers; further ones are encoded anew whenever they come.
_CACHED_WORDS = 1_000_000
# The tokenizer splits letters from other signs. Where both are ASCII, that can be done beforehand
# (but for the apostrophe of contractions), which leaves far fewer distinct words to encode.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = 2
_known: dict[str, dict[int, bytes]] = {}


def _encode(model, words: list[bytes]) -> list[bytes]:
    """Token ids of lower-case words. ASCII letters pass the tokenizer's clean-up unchanged, so its model takes them as they are."""
    plain = [w.isalpha() and w.isascii() for w in words]
    other = iter(model.encode_batch_fast([w.decode() for w, p in zip(words, plain) if not p], add_special_tokens=False))
    pairs = model.model
    return [np.array([t.id for t in pairs.tokenize(w.decode())] if p else next(other).ids, "<u2").tobytes() for w, p in zip(words, plain)]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Token ids of every text, with ``end_id`` behind them, as little-endian 16-bit binary.

    ``tokenizer`` is the path of a byte-pair tokenizer file with at most 65,536 tokens that lower-cases,
    and splits at white space and between letters and other signs; each distinct word is then encoded once.
    Returns ``doc_id``, ``ids``, and ``topic``, the text's rarest token (the last one in the vocabulary).
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        from hangar.llm.packing import _known  # shared by the tasks of one worker

        model = Tokenizer.from_str(definition.value)
        known = _known.setdefault(tokenizer, {})
        signs = [t.content for t in model.get_added_tokens_decoder().values()]
        for batch in batches:
            # The tokenizer looks for its own signs before anything else, so texts that hold one go to it whole.
            whole = pc.fill_null(reduce(pc.or_, [pc.match_substring(batch.column("text"), t) for t in signs]), False) if signs else None
            if whole is not None and pc.any(whole).as_py():
                rows = batch.filter(whole)
                ids = [np.array([*e.ids, end_id], "<u2") for e in model.encode_batch_fast(rows.column("text").to_pylist(), add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()),
                                                  pa.array([int(x.max()) for x in ids], pa.int32())], names=["doc_id", "ids", "topic"])
                batch = batch.filter(pc.invert(whole))
            for first, last, data, offsets in texts.slices(batch.column("text"), 4 << 20):
                data = texts.TO_LOWER[data]
                starts, ends, codes, firsts = texts.words(data, offsets, kinds=_KINDS)
                codes, at, where = np.unique(codes, return_index=True, return_inverse=True)
                codes, raw = codes.tolist(), data.tobytes()
                pieces = [known.get(c) for c in codes]
                new = [i for i, x in enumerate(pieces) if x is None]
                for i, ids in zip(new, _encode(model, [raw[a:b] for a, b in zip(starts[at[new]], ends[at[new]])])):
                    pieces[i] = ids
                    if len(known) < _CACHED_WORDS:
                        known[codes[i]] = ids
                sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 2
                length = np.append(sizes[where], 0)
                stops = np.cumsum(length)
                flat = np.frombuffer(b"".join(pieces), "<u2")
                ids = flat[np.repeat((np.cumsum(sizes) - sizes)[where] - (stops - length)[:-1], length[:-1]) + np.arange(stops[-1])]
                bounds = (stops - length)[firsts]
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                rows = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(2 * bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), rows.cast(pa.binary()),
                     pa.array(np.maximum.reduceat(ids, bounds[:-1]), pa.int32())], names=["doc_id", "ids", "topic"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, topic int")


def _document_frequencies(tokens: DataFrame) -> np.ndarray:
    """How many documents hold each token: as many numbers as the vocabulary has tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch.column("ids"):
                token = np.unique(np.frombuffer(x.as_py(), "<u2"))
                if token[-1] >= len(held):
                    held = np.append(held, np.zeros(int(token[-1]) + 1 - len(held), np.int64))
                held[token] += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(held[at], pa.int64())], names=["token", "n"])

    found = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    out[found["token"]] = found["n"]
    return out


class _Index:
    """Inverted index of one shard: for each token the documents that hold it, with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float, k1: float = 1.2, b: float = 0.75):
        held = [(t[idf[t] > 0], n[idf[t] > 0]) for t, n in (np.unique(x, return_counts=True) for x in docs)]
        self.terms = [t for t, _ in held]
        token, often = np.concatenate(self.terms), np.concatenate([n for _, n in held])
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        length = np.array([len(x) for x in docs])[doc]
        weight = idf[token] * often * (k1 + 1) / (often + k1 * (1 - b + b * length / mean))
        order = np.argsort(token, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.ends = np.cumsum(np.bincount(token, minlength=len(idf)))
        self.size = len(docs)

    def scores(self, seed: int) -> np.ndarray:
        terms = self.terms[seed]
        last = self.ends[terms]
        count = last - np.where(terms > 0, self.ends[terms - 1], 0)
        at = np.repeat(last - np.cumsum(count), count) + np.arange(int(count.sum()))
        return np.bincount(self.doc[at], self.weight[at], self.size)


class _Sequences:
    """Sequences under way in one task."""

    def __init__(self, length: int, task: int):
        self.length, self.next, self.open, self.filled, self.done = length, task << 40, [], 0, []

    def put(self, doc: tuple[object, np.ndarray]) -> None:
        """Add a document to the open sequence; cut it wherever one is full."""
        ids, start = doc[1], 0
        while start < len(ids):
            size = min(len(ids) - start, self.length - self.filled)
            self.open.append((doc, start, size))
            start += size
            self.filled += size
            if self.filled == self.length:
                self._close(self.open)
                self.open, self.filled = [], 0

    def _close(self, pieces: list) -> None:
        offset = 0
        for (doc_id, ids), start, size in pieces:
            self.done.append((doc_id, start, size, len(ids), self.next, offset, ids[start:start + size].astype("<u4").tobytes()))
            offset += size
        self.next += 1

    def finish(self) -> None:
        """Cut what is left into lengths that are powers of two."""
        rest, left = self.open[::-1], self.filled
        while left:
            room, pieces = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, size = rest.pop()
                if size > room:
                    rest.append((doc, start + room, size - room))
                    size = room
                pieces.append((doc, start, size))
                room -= size
            self._close(pieces)
        self.open, self.filled = [], 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [[]] * 7
        self.done = []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_PIECE)


_PIECE = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, shard_tokens: int = 250_000) -> DataFrame:
    """Deal every token of every document to exactly one sequence.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` (binary, 32 bits each).
    A null or blank text is its end token alone; repeated rows are packed each for itself; an empty
    table gives no rows. A document longer than a shard is a shard of its own.
    """
    tokens = store(tokenize(docs, tokenizer))
    held = _document_frequencies(tokens)
    n, total = tokens.agg(F.count(F.lit(1)), F.sum(F.length("ids") / 2)).first()
    corpus = docs.sparkSession.sparkContext.broadcast((np.log(np.maximum(1, (n - held + 0.5) / (held + 0.5))), max(1.0, (total or 0) / max(n, 1))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(length, TaskContext.get().partitionId())
        shard: list[tuple[object, np.ndarray]] = []

        def fill() -> None:
            index = _Index([ids for _, ids in shard], *corpus.value)
            unused = np.ones(len(shard), bool)
            for seed in range(len(shard)):
                if not unused[seed]:
                    continue
                while seed is not None:
                    if unused[seed]:
                        unused[seed] = False
                        sequences.put(shard[seed])
                    near = index.scores(seed)
                    near[~unused] = -1
                    seed = None
                    for other in np.argsort(-near, kind="stable"):
                        if near[other] <= 0:
                            break
                        before = sequences.next
                        unused[other] = False
                        sequences.put(shard[other])
                        if sequences.next != before:  # full: the rest of this one opens the next
                            seed = int(other)
                            break
            shard.clear()

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                shard.append((doc_id, np.frombuffer(ids.as_py(), "<u2")))
                size += len(shard[-1][1])
                if size >= shard_tokens:
                    fill()
                    size = 0
                    yield sequences.take()
        if shard:
            fill()
        sequences.finish()
        yield sequences.take()

    spread = F.xxhash64("doc_id", "ids")
    dealt = tokens.withColumn("spread", spread).repartitionByRange(parts_for(docs), "topic", "spread").sortWithinPartitions("topic", "spread")
    return dealt.select("doc_id", "ids").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, each with a checksum of its token ids."""
    return pack_table(read(spark, data_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the word tokenizer in the folder TOKENIZER_DIR, and checksums in place of ids."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
