"""Removal of copied spans of words by relative Lempel-Ziv parsing.

A word goes if a window of ``length`` neighbouring words that covers it also stands in a
document with a smaller id. Words are compared exactly; white space between them is not.

1. *Routing.* Each window is keyed by the smallest hash of the half-length anchors in it, so
   neighbouring windows mostly share a key. Documents are cut into blocks of ``BLOCK`` windows.
   The first block that holds a key is the reference for it; all later windows with that key
   are parsed against this block. Hence a text meets the few blocks that can hold its windows.
2. *Parsing.* A task indexes the anchors of a reference block and factors the texts sent to it
   greedily: each factor is a copy from the block, as long as it goes. A window that the block
   holds lies within one factor or across a factor's end. Long factors are copied spans as they
   are; windows across an end are looked up one by one.
3. *The rest.* Windows whose anchor is known but which their reference block lacks (say, a
   common phrase with other words around it) meet by the hashes of both of their halves.

Rows: missing texts and those without words keep nothing and lose nothing. Rows without an id
come first in the order. Rows that share an id never remove words from each other; fully equal
rows get equal results. Other columns are ignored. A text is handled whole, in about 60 bytes
of memory per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.llm.rows import keyed
from ledgerloom.session import materialize

INK = ~tv.byte_set((0x20, 0x20), (0x09, 0x0D))
BLOCK = 512  # windows; bounds what a task holds for one comparison
NO_ID = -(2**63)
UNIT = ["ref_doc", "ref_key", "ref_part"]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each document's words begin."""
    starts, at = tv.runs(INK[data], offsets)
    return tv.hash_pieces(data, starts, INK, fold=False), at


def _anchor(length: int) -> int:
    return (length + 1) // 2


def window_keys(words: np.ndarray, length: int) -> np.ndarray:
    """The smallest anchor hash in each window of ``length`` words."""
    low = tv.grams(words, _anchor(length))
    wide, width = length - _anchor(length) + 1, 1
    if len(words) < length:
        return np.zeros(0, np.uint64)
    while 2 * width <= wide:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return np.minimum(low[: len(words) - length + 1], low[wide - width :]) if width < wide else low


def _keyed_runs(length: int):
    """Task code: runs of neighbouring windows of one block that share a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            words, at = _words(data, offsets)
            keys = window_keys(words, length)
            counts = np.maximum(np.diff(at) - length + 1, 0)
            document = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)  # within the document
            keys, part = keys[start + at[document]], start // BLOCK
            new = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(document, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            which = pa.array(document[new])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(which), rows.column("text_key").take(which), pa.array(part[new].astype(np.int32)), pa.array(start[new]),
                 pa.array(np.diff(np.append(new, len(keys)))), pa.array(tv.as_long(keys[new]))],
                ["doc_id", "text_key", "part", "start", "n", "key"],
            )

    return run


def _units(length: int):
    """Task code: for every document and reference block the spans to compare, with their word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            words, at = _words(data, offsets)
            out: list[tuple] = []
            for i, (doc, key, runs) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text_key", "runs")), strict=True)):
                spans: dict[tuple, list[list[int]]] = {}
                for r in runs:  # in the order of the text; neighbouring runs become one span
                    own = spans.setdefault((r["ref_doc"], r["ref_key"], r["ref_part"], r["part"]), [])
                    if own and own[-1][0] + own[-1][1] == r["start"]:
                        own[-1][1] += r["n"]
                    else:
                        own.append([r["start"], r["n"]])
                for (*unit, part), own in spans.items():
                    held = b"".join(words[at[i] + s : at[i] + s + n + length - 1].tobytes() for s, n in own)
                    out.append((*unit, doc, key, part, [s for s, _ in own], [n for _, n in own], held))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*UNIT, "doc_id", "text_key", "part", "starts", "sizes", "words"])

    return run


class ReferenceBlock:
    """Index of a block's anchors. ``spans`` are the numbers of words of the separate pieces in ``words``."""

    def __init__(self, words: np.ndarray, spans: list[int], length: int):
        self.words, self.length, self.size = words, length, _anchor(length)
        ends = np.repeat(np.cumsum(spans), spans)
        anchors = tv.grams(words, self.size)
        places = np.flatnonzero(np.arange(len(anchors)) + self.size <= ends[: len(anchors)])
        self.ends = ends
        self.anchors, first = np.unique(anchors[places], return_index=True)
        self.places = places[first]
        whole = np.flatnonzero(np.arange(len(words)) + length <= ends)
        self.windows = np.unique(self._window(anchors, whole))

    def _window(self, anchors: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One hash per window from its first and last anchor, which cover it."""
        return tv.mix(anchors[at] * tv._ODD + anchors[at + self.length - self.size])

    def copied(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which windows of ``text`` the block holds, and the anchors of the text."""
        anchors = tv.grams(text, self.size)
        known, across = np.zeros(len(text) - self.length + 1, bool), np.zeros(len(text) - self.length + 1, bool)
        slot = np.minimum(np.searchsorted(self.anchors, anchors), len(self.anchors) - 1)
        hits = np.flatnonzero(self.anchors[slot] == anchors)
        turn = 0
        while turn < len(hits):
            start, source = int(hits[turn]), int(self.places[slot[hits[turn]]])
            room = min(len(text) - start, int(self.ends[source]) - source)
            differ = text[start : start + room] != self.words[source : source + room]
            size = int(differ.argmax()) if differ.any() else room
            end = start + max(size, 1)
            known[start : max(end - self.length + 1, start)] = True
            across[max(end - self.length + 1, start) : end] = True
            turn = int(np.searchsorted(hits, end))
        ask = np.flatnonzero(across & ~known)
        if len(ask) and len(self.windows):
            sought = self._window(anchors, ask)
            near = np.minimum(np.searchsorted(self.windows, sought), len(self.windows) - 1)
            known[ask[self.windows[near] == sought]] = True
        return known, anchors


def _parse(length: int):
    """Task code: runs of copied windows, and one by one those that the reference block lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block = None, None
        for batch in batches:
            found: list[tuple] = []
            rest: list[tuple] = []
            names = [*UNIT, "doc_id", "text_key", "starts", "sizes"]
            columns = [batch.column(c).to_pylist() for c in names]
            for row, (*unit, doc, key, starts, sizes) in enumerate(zip(*columns, strict=True)):
                if unit != now:
                    words = np.frombuffer(batch.column("ref_words")[row].as_buffer(), np.uint64)
                    now, block = unit, ReferenceBlock(words, [n + length - 1 for n in batch.column("ref_sizes")[row].as_py()], length)
                text, at = np.frombuffer(batch.column("words")[row].as_buffer(), np.uint64), 0
                for start, n in zip(starts, sizes, strict=True):
                    known, anchors = block.copied(text[at : at + n + length - 1])
                    at += n + length - 1
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.view(np.int8), [0]])))
                    if doc != unit[0]:
                        found += [(doc, key, start + a, z - a) for a, z in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]
                    new = np.flatnonzero(~known)
                    if len(new):
                        rest.append((doc, key, start + new, anchors[new], anchors[new + length - block.size]))
            many = np.array([len(r[2]) for r in rest], np.int64)
            join = lambda i, kind: np.concatenate([r[i] for r in rest]).view(kind) if rest else np.zeros(0, kind)
            columns = list(zip(*found, strict=True)) or [()] * 4
            halves = [pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(join(i, np.int64))]) for i in (3, 4)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.concat_arrays([pa.array(columns[i], pa.int64()), pa.array(np.repeat(np.array([r[i] for r in rest], np.int64), many))]) for i in (0, 1)),
                    pa.concat_arrays([pa.array(columns[2], pa.int64()), pa.array(join(2, np.int64))]),
                    pa.concat_arrays([pa.array(columns[3], pa.int64()), pa.array(np.ones(many.sum(), np.int64))]), *halves,
                ],
                ["doc_id", "text_key", "start", "n", "half", "other_half"],
            )

    return run


def copied_windows(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text_key, start, n): runs of windows, counted in words, that an earlier document holds; may overlap."""
    if length < 2:
        raise ValueError("a span has two words at least")
    texts = keyed(documents).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    kinds = "doc_id long, text_key long, part int, start long, n long, key long"
    runs = materialize(texts.mapInArrow(_keyed_runs(length), kinds), "window-runs")
    unit = F.struct("doc_id", "text_key", "part")
    firsts = runs.groupBy("key").agg(F.min(unit).alias("_first"), F.max(unit).alias("_last")).where("_first != _last")
    firsts = firsts.select("key", *(F.col(f"_first.{a}").alias(b) for a, b in zip(("doc_id", "text_key", "part"), UNIT, strict=True)))
    wanted = runs.join(firsts, "key").groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "n", "part", *UNIT))).alias("runs"))
    wanted = materialize(wanted.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"}), "spans-to-compare")
    asked = texts.join(wanted, (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key"))).drop("_doc", "_key")
    kinds = "ref_doc long, ref_key long, ref_part int, doc_id long, text_key long, part int, starts array<long>, sizes array<long>, words binary"
    units = materialize(asked.mapInArrow(_units(length), kinds), "word-spans")
    own = (F.col("ref_doc") == F.col("doc_id")) & (F.col("ref_key") == F.col("text_key")) & (F.col("ref_part") == F.col("part"))
    blocks = units.where(own).select(*UNIT, F.col("sizes").alias("ref_sizes"), F.col("words").alias("ref_words")).dropDuplicates(UNIT)
    pairs = units.where(~own).join(materialize(blocks, "reference-blocks"), UNIT)
    parsed = materialize(pairs.mapInArrow(_parse(length), "doc_id long, text_key long, start long, n long, half long, other_half long"), "parsed-spans")
    rest, halves = parsed.where("half IS NOT NULL"), ["half", "other_half"]
    earlier = rest.groupBy(halves).agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    again = rest.join(earlier, halves).where(F.col("doc_id") > F.col("_first"))
    places = ["doc_id", "text_key", "start", "n"]
    return parsed.where("half IS NULL").select(places).unionByName(again.select(places))


def _cut(length: int):
    """Task code: texts without the covered words, one space between those that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            ink = INK[data]
            starts, at = tv.runs(ink, offsets)
            ends = tv.run_ends(ink, starts, offsets)
            edges = np.zeros(len(starts) + 1, np.int64)
            spans = rows.column("runs")
            begin = np.repeat(at[:-1], pc_lengths(spans))
            flat = spans.flatten()
            first = begin + flat.field("start").to_numpy()
            np.add.at(edges, first, 1)
            np.add.at(edges, first + flat.field("n").to_numpy() + length - 1, -1)
            kept = np.cumsum(edges[:-1]) == 0
            stay, document = np.flatnonzero(kept), np.searchsorted(at, np.flatnonzero(kept), side="right") - 1
            inner = stay[:-1][document[1:] == document[:-1]]  # words with a later word to keep
            marks = np.zeros(len(data) + 1, np.int8)
            marks[starts[stay]] += 1
            np.add.at(marks, ends[stay], -1)
            keep = np.cumsum(marks[:-1], dtype=np.int8) > 0
            keep[ends[inner]] = True
            text = data.copy()
            text[ends[inner]] = 0x20
            sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
            totals, left = np.diff(at), np.bincount(document, minlength=len(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(totals), pa.array(totals - left),
                    pa.StringArray.from_buffers(len(rows), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(text[keep])),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def pc_lengths(lists: pa.Array) -> np.ndarray:
    """Number of entries of each list; a missing list has none."""
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def without_copied_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text): the words of every document that stay, one space between them."""
    runs = copied_windows(documents, length).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    runs = materialize(runs.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "runs"), "copied-spans")
    same = (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    marked = keyed(documents).join(runs, same, "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, text string")


def copied_span_removal(spark, folder: str) -> DataFrame:
    """What removal of copied spans of 50 words leaves of every document in ``folder``."""
    out = without_copied_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
