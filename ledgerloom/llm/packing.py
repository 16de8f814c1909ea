"""Packing tokenised documents into training sequences, best fit with bounded space.

Documents end with an end token. Those longer than a sequence are cut into full pieces and
a rest; all others stay whole. Each task keeps a fixed number of open sequences, found by
their free space through a bitset: a piece goes where it leaves the least space, a new
sequence opens when none has room, and when too many are open the fullest closes first.

Token ids are computed once. The packing itself reads only the written lengths, so a task
that runs again gives the same answer, and few large tasks leave few sequences half empty.

Rows: a missing text is an empty one and still yields its end token. Repeated rows are
packed each. An empty table gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.llm.tokens import encoded
from ledgerloom.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
OPEN = 1024  # sequences a task keeps open
TASK_SEQUENCES = 20_000  # sequences that one task packs, about


def token_pieces(documents: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of at most ``size`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, streams in encoded(batches, vocabulary):
            out: list[tuple[int | None, int, int, int, int]] = []
            for doc, ids in zip(rows.column("doc_id").to_pylist(), streams, strict=True):
                whole = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), size)):
                    part = whole[start : start + size]
                    out.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return tv.map_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, PIECES)


class OpenSequences:
    """Best fit over at most ``most`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit i is set while a sequence with i free tokens is open
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.made
            self.made += 1
        if space > length:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space


def pack_pieces(pieces: DataFrame, size: int, most_open: int = OPEN) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every task numbers its own sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenSequences(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    total = pieces.agg(F.sum("length")).first()[0] or 0
    return pieces.coalesce(max(1, round(total / size / TASK_SEQUENCES))).mapInArrow(run, PIECES + ", sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their place: PIECES plus sequence_id and offset.

    ``tokenizer`` is the path of a ``tokenizers`` file; by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return pack_pieces(materialize(token_pieces(documents, vocabulary, size, end_id), "pieces"), size)


def packed_sequences(spark, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 4,096 tokens."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
