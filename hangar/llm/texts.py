"""Helpers shared by the text operators: reading, staging, and words of Arrow text columns as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.sources.tables import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a missing document id: such rows come after all others.
NO_ID = 2**63 - 1

# Space and the control characters tab to carriage return end a word; nothing else does.
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
_ODD = np.random.default_rng(20240602).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating what came before.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(col: Column | str) -> Column:
    """Lower-case A to Z only; other letters stay, whatever the locale."""
    return F.translate(col, UPPER, LOWER)


def parts_for(df: DataFrame) -> int:
    """Shuffle partitions of the session: the one setting by which a deployment sizes its tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes (one row at least).

    Yields first row, row after the last, their bytes, and the rows' offsets in them. Null is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each row ``mask`` marks."""
    total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal ones stay equal and others look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(data: np.ndarray, starts: np.ndarray, skip: np.ndarray | None) -> np.ndarray:
    """One 64-bit code for each stretch of bytes from a start to the next start, without skipped bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = BYTE_CODES[data[starts[0]:]] * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    value ^= value >> np.uint64(32)
    if skip is not None:
        value[skip[starts[0]:]] = 0
    return mix(np.add.reduceat(value, starts - starts[0]))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
          kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of rows laid end to end: starts, ends, 64-bit codes, and each row's first word.

    ``kinds`` numbers the 256 bytes; words are also cut between two bytes of different kinds above 0.
    """
    if lower:
        data = TO_LOWER[data]
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], blank[:-1])) if len(data) else blank
    after = np.concatenate((blank[1:], [True])) if len(data) else blank
    if kinds is not None and len(data):
        kind = kinds[data]
        edge[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    starts = np.flatnonzero(~blank & (before | edge[:-1]))
    ends = np.flatnonzero(~blank & (after | edge[1:])) + 1
    return starts, ends, _codes(data, starts, blank), np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of rows laid end to end: codes, whether they hold a word, and each row's first line."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets[:-1]] = True
    begins[1:][data == 10] = True
    starts = np.flatnonzero(begins[:-1])
    codes = _codes(data, starts, data == 10)
    full = per_row(~_BLANK[data], np.append(starts, len(data))) > 0
    return codes, full, np.searchsorted(starts, offsets)


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` neighbouring codes; the caller leaves out those that cross rows."""
    size = max(0, len(codes) - n + 1)
    out = np.zeros(size, np.uint64)
    for j in range(n):
        out += codes[j:j + size] * _ODD[j]
    return mix(out)


def row_of(firsts: np.ndarray) -> np.ndarray:
    """The row of each word (or line), from every row's first one."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
