"""Vectorised words and hashes over Arrow text columns, shared by the text operators.

Tasks get documents as Arrow batches. The functions here read the UTF-8 bytes of a whole
column as one numpy array, so cutting words and hashing them costs a few array passes per
byte and no Python work per word. UTF-8 keeps ASCII bytes and multi-byte characters apart,
so rules about ASCII characters can be applied to bytes.

Hashes are 64 bits wide. They are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20  # text handled at once in a task; one longer document is handled alone
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them do not meet by structure."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next chunk."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 2 * CHUNK_BYTES:
            _powers[name] = have
    return have[:n]


def map_texts(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kinds: str) -> DataFrame:
    """``mapInArrow`` for rows that carry whole texts or sets, handed over in batches of about 4 MB.

    Spark counts 10,000 rows to a batch, which for texts are tens of MB in the executor and again
    in each Python worker. The size is read when the result is computed, so it is set for the
    session, unless that names one itself.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SIZE, None) is None:
        conf.set(BATCH_SIZE, "4m")
    return rows.mapInArrow(task, kinds)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole documents: (rows, bytes, offsets of the documents in the bytes).

    A run has at most ``size`` bytes, or one document. A missing text counts as an empty one.
    """
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        if not len(texts):
            continue
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, where, what = texts.buffers()
        offsets = np.frombuffer(where, dtype=wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(what, dtype=np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table over the 256 byte values that is true inside the given ranges (ends included)."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def fold_case(table: np.ndarray) -> np.ndarray:
    """The table with A-Z treated as a-z."""
    out = table.copy()
    out[0x41:0x5B] = table[0x61:0x7B]
    return out


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the maximal true runs within each document, and where each document's runs begin."""
    first = inside.copy()
    if len(inside):
        first[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def run_ends(inside: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End (exclusive) of each run found by ``runs``."""
    last = inside.copy()
    if len(inside):
        last[:-1] &= ~inside[1:]
        finals = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[finals] = inside[finals]
    return np.flatnonzero(last) + 1


def hash_pieces(data: np.ndarray, starts: np.ndarray, keep: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of the kept bytes from each start up to the next one.

    Bytes outside ``keep`` (a table over byte values) do not count; with ``fold`` A-Z hash as a-z.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = fold_case(_BYTE_VALUES) if fold else _BYTE_VALUES
    weighted = np.where(keep, values, np.uint64(0))[data]
    weighted *= _power("up", _BASE, len(data))
    sums = np.add.reduceat(weighted, starts)
    return mix(sums * _power("down", pow(_BASE, -1, 2**64), len(data))[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of all bytes of each span; hashes with different seeds are independent."""
    values = mix(_BYTE_VALUES + np.uint64(seed)) if seed else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", pow(_BASE, -1, 2**64), len(data) + 1)[starts])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbours, in order; one entry per possible start."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n]
        total *= _ODD
    return mix(total)


def as_long(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(hashes).view(np.int64)


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Copy of UTF-8 bytes with A-Z and the capital letters from U+00C0 to U+00DE in lower case."""
    out = data + (((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) << 5)
    lead = np.flatnonzero(data[:-1] == 0xC3) + 1 if len(data) else np.zeros(0, np.int64)
    capital = lead[(data[lead] <= 0x9E) & (data[lead] != 0x97)]
    out[capital] += 0x20
    return out
