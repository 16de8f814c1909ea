"""Removal of repeated lines by overlapping windows of three lines.

Every three neighbouring lines of a document are hashed together. A window that also
occurs earlier (in a document with a smaller id, or further up in the same one) is
repeated; all lines that repeated windows cover are removed. Single lines that recur on
their own stay, as headings and table rules do.

Lines are compared without the white space around them, but with all that stands inside. Blank lines
are no lines: they count towards no window and go only where they lie within a removed passage.
Windows are told apart by 128-bit hashes.

Rows: documents with fewer than three lines, and missing or empty texts, stay as they are.
Of fully equal rows (id and text) every one keeps its first copy of a passage. Documents
without an id come first in the order. Columns other than ``text`` pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.llm.rows import join_findings, keyed
from ledgerloom.session import materialize

INK = ~tv.byte_set((0x20, 0x20), (0x09, 0x0D))
WINDOW = 3


def _inked_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all lines, which of them have ink, and per document where its lines and its inked lines begin."""
    starts, at = tv.runs(np.ones(len(data), bool), offsets)
    breaks = np.flatnonzero(data[:-1] == 0x0A) + 1 if len(data) else starts
    starts = np.union1d(starts, breaks)
    at = np.searchsorted(starts, offsets)
    inked = np.add.reduceat(INK[data].astype(np.int64), starts) > 0 if len(starts) else np.zeros(0, bool)
    return starts, inked, at, np.concatenate([[0], np.cumsum(inked)])[at]


def line_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, last, hash, hash2) for every three neighbouring lines; first and last are line numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            starts, inked, at, inked_at = _inked_lines(data, offsets)
            ink = np.flatnonzero(INK[data])  # a line counts from its first visible character to its last
            begin = ink[np.searchsorted(ink, starts[inked])]
            end = ink[np.searchsorted(ink, np.append(starts[1:], len(data))[inked]) - 1] + 1
            hashes, others = (tv.grams(tv.hash_spans(data, begin, end, seed), WINDOW) for seed in (0, 1))
            if not len(hashes):
                continue
            lines = np.flatnonzero(inked)
            first = np.arange(len(hashes))
            owner = np.searchsorted(inked_at, first, side="right") - 1
            whole = first + WINDOW <= inked_at[owner + 1]
            first, owner = first[whole], owner[whole]
            number = lines - at[np.searchsorted(at, lines, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(owner)), rows.column("text_key").take(pa.array(owner)),
                    pa.array(number[first]), pa.array(number[first + WINDOW - 1]), pa.array(tv.as_long(hashes[first])), pa.array(tv.as_long(others[first])),
                ],
                ["doc_id", "text_key", "first", "last", "hash", "hash2"],
            )

    return tv.map_texts(keyed(documents), run, "doc_id long, text_key long, first long, last long, hash long, hash2 long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered lines of each text; adds the numbers of lines before and removed."""
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist(), strict=True):
            lines = text.split("\n") if text else []
            gone = np.zeros(len(lines), bool)
            for span in spans or ():
                gone[span["first"] : span["last"] + 1] = True
            if gone.any():
                text = "\n".join(line for line, out in zip(lines, gone.tolist(), strict=True) if not out)
            texts.append(text)
            totals.append(len(lines))
            removed.append(int(gone.sum()))
        new = {"text": pa.array(texts, pa.string()), "__lines": pa.array(totals, pa.int64()), "__removed": pa.array(removed, pa.int64())}
        names = [n for n in batch.schema.names if n != "__spans"]
        yield pa.RecordBatch.from_arrays([new.get(n, None) if n in new else batch.column(n) for n in names] + [new["__lines"], new["__removed"]], names + ["__lines", "__removed"])


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, plus ``__lines`` and ``__removed`` (counts of lines)."""
    windows = materialize(line_windows(documents), "line-windows")
    place = F.struct("doc_id", "text_key", "first")
    same = ["hash", "hash2"]
    firsts = windows.groupBy(same).agg(F.min(place).alias("_place"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    later = windows.join(firsts, same).where(~place.eqNullSafe(F.col("_place")))
    spans = later.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("__spans"))
    marked = join_findings(documents, materialize(spans, "repeated-lines"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return tv.map_texts(marked, _cut, f"{kinds}, __lines long, __removed long")


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document of ``folder`` with its text after removal and the numbers of lines."""
    out = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", F.col("__lines").alias("n_lines"), F.col("__removed").alias("n_removed"), "text")
