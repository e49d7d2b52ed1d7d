"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank, one after the other, takes quadratic time on long pieces. The result can be
found from left to right instead: a sequence of tokens is the exact result of all merges if each two
neighbours are, taken by themselves. So every place takes its longest token that fits the one before
it, and where none fits, the last token gives way to a shorter one. Each start of a piece has one
result only, so a place that failed once is never tried again. An Aho-Corasick automaton finds all
tokens of a piece in one pass; it works on characters, so bytes are mapped to Latin-1.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from hangar.llm.texts import read

#: Splits a text into pieces; no token crosses them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word with the white space before it. Pieces don't cross these cuts, and depend on nothing beyond them.
_WORDS = r"\s*\S+|\s+"
#: Words, pieces and pairs of tokens that a Python worker remembers before it starts afresh.
_REMEMBERED = 500_000
_BATCH_TOKENS = 1 << 20


class Encoder(dict):
    """Words of texts with their token ids (32 bits each), found when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        super().__init__()
        self.ranks, self.words, self.pieces = ranks, regex.compile(_WORDS).findall, regex.compile(pattern).findall
        self.bytes = [b""] * (max(ranks.values()) + 1)
        self.tokens = ahocorasick.Automaton()
        for value, token in ranks.items():
            self.bytes[token] = value
            self.tokens.add_word(value.decode("latin-1"), value)
        self.tokens.make_automaton()
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.merges: dict[str, list[int]] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(word):
            found = self.merges.get(piece)
            if found is None:
                value = piece.encode()
                token = self.ranks.get(value)  # a piece that is a token stays whole, whatever merges would give
                found = self.merged(value) if token is None else [token]
                if len(piece) <= 64:
                    _remember(self.merges, piece, found)
            ids += found
        found = np.array(ids, np.int32).tobytes()
        if len(word) <= 64:
            _remember(self, word, found)
        return found

    def merged(self, value: bytes) -> list[int]:
        """The tokens of one piece, as merging by rank gives them."""
        options: list[list[bytes]] = [[] for _ in value]
        for end, token in self.tokens.iter(value.decode("latin-1")):
            options[end - len(token) + 1].append(token)  # the longest comes last
        failed = bytearray(len(value) + 1)
        path, at, before = [], 0, b""
        while at < len(value):
            here = options[at]
            while here and (failed[at + len(here[-1])] or not self.fits(before, here[-1])):
                here.pop()
            if here:
                before = here[-1]
                path.append(before)
                at += len(before)
            else:
                failed[at] = 1
                at -= len(path.pop())
                before = path[-1] if path else b""
        return [self.ranks[token] for token in path]

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether merges leave these two neighbours as they are; ``before`` is empty at the start of a piece."""
        known = self.pairs.get((before, token))
        if known is None:
            known = self.halves(token) is not None and (not before or not self._joined(before, token))
            _remember(self.pairs, (before, token), known)
        return known

    def _joined(self, left: bytes, right: bytes) -> bool:
        """Whether some merge crosses the border of two tokens.

        Undoes the merges of both, the latest first, and looks at the two parts that meet at the border:
        they are merged if that ranks before the merges that used them up. Of equal ranks the leftmost comes first.
        """
        left_end = right_end = len(self.bytes)
        while True:
            if (rank := self.ranks.get(left + right)) is not None and rank < left_end and rank <= right_end:
                return True
            made = [self.ranks[x] if len(x) > 1 else -1 for x in (left, right)]
            if made == [-1, -1]:
                return False
            if made[0] > made[1]:
                left_end, left = made[0], self.halves(left)[1]
            else:
                right_end, right = made[1], self.halves(right)[0]

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that the last merge of a token joined; None if merges never give the token."""
        if token not in self.parts:
            parts = self._merge(token, 2)
            self.parts[token] = (parts[0], parts[-1]) if len(parts) <= 2 else None
        return self.parts[token]

    def merge_by_rank(self, value: bytes) -> list[int]:
        """The same tokens found the slow way."""
        return [self.ranks[p] for p in self._merge(value, 1)]

    def _merge(self, value: bytes, until: int) -> list[bytes]:
        """Merge the two neighbours of lowest rank, the leftmost first, until so many parts are left or none can be merged."""
        parts, never = [value[i:i + 1] for i in range(len(value))], len(self.bytes)
        while len(parts) > until:
            ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == never:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


def _remember(known: dict, key, value) -> None:
    if len(known) >= _REMEMBERED:
        known.clear()
    known[key] = value


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token})


def _with(rows: DataFrame, name: str, kind) -> StructType:
    return StructType([f for f in rows.schema.fields if f.name != name] + [StructField(name, kind)])


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``ids``, the tokens of the whole text; a null or empty text has none.

    ``vocabulary`` is the path of a rank file: a token in base 64 and its rank per line, all 256 bytes
    among them. Other columns and repeated rows stay; a column called ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())
    kept = [c for c in docs.columns if c not in (text_col, "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hangar.llm.byte_bpe import _encoder  # shared by the tasks of one worker

        encoder = _encoder(ranks.value)
        for batch in batches:
            first, size, found = 0, 0, []
            for row, text in enumerate(batch.column(text_col), 1):
                found.append(encoder.encode(text.as_py() or ""))
                size += len(found[-1])
                if size >= _BATCH_TOKENS or row == len(batch):
                    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                    part = [batch.column(c).slice(first, row - first) for c in kept]
                    yield pa.RecordBatch.from_arrays([*part, lists], names=[*kept, "ids"])
                    first, size, found = row, 0, []

    return docs.select(*kept, text_col).mapInArrow(run, _with(docs.select(*kept), "ids", ArrayType(IntegerType())))


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``bytes``, what ``ids`` stand for; bytes, because a cut list of tokens may end inside a character."""
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())
    kept = [c for c in tokens.columns if c != "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hangar.llm.byte_bpe import _encoder

        decoder = _encoder(ranks.value)
        for batch in batches:
            found = [decoder.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(found, pa.binary())], names=[*kept, "bytes"])

    return tokens.select(*kept).mapInArrow(run, _with(tokens.select(*kept), "bytes", BinaryType()))


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
