"""Benchmark decontamination by winnowing.

A benchmark item leaks into a document when ``window`` consecutive words of it occur there.

1. *Winnow.* Every window holds ``window - gram + 1`` overlapping word grams; the smallest
   gram hash is the window's fingerprint. Equal windows have equal fingerprints, wherever
   they stand, so every shared span of ``window`` words is found.
2. *Join.* Fingerprints of the benchmark meet those of the documents inside the tasks that
   read the documents. Benchmarks with more than ``FINGERPRINTS`` of them are taken in
   blocks, one pass over the documents each, so what a task holds is bounded.
3. *Extend.* A hit grows to the whole windows around it; those are joined with the windows
   of the items, and overlapping windows merge into covered words.

Words are runs of letters and digits after A-Z are lower-cased; every non-ASCII character
counts as a letter. An item shorter than a window is one window of its own length.

Rows: a missing or wordless text has no words and no hits. Repeated rows each get their own
equal result; items that repeat an id are one item. Items without an id are searched for as
well; only the lists of ids leave them out. With an empty benchmark nothing is hit.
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

WORD = tv.fold_case(tv.byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)))
FINGERPRINTS = 2_000_000  # benchmark fingerprints that a task holds at once (16 MB)
HITS = "doc_id long, text_key long, n_words long, starts array<long>, sizes array<long>, windows array<long>"


def _fingerprints(words: np.ndarray, size: int, gram: int) -> np.ndarray:
    """Smallest gram hash of every window of ``size`` words."""
    grams = tv.grams(words, min(gram, size))
    n = len(words) - size + 1
    if n <= 0:
        return grams[:0]
    low = grams[:n].copy()
    for i in range(1, len(grams) - n + 1):
        np.minimum(low, grams[i : i + n], out=low)
    return low


def item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """(item_id, size, fingerprint, hash) of every window of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            starts, at = tv.runs(WORD[data], offsets)
            words = tv.hash_pieces(data, starts, WORD)
            for i, item in enumerate(rows.column("item_id")):
                own = words[at[i] : at[i + 1]]
                if not len(own):
                    continue
                size = min(window, len(own))
                hashes = tv.grams(own, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([item.as_py()] * len(hashes), pa.string()), pa.array(np.full(len(hashes), size)),
                        pa.array(tv.as_long(_fingerprints(own, size, gram))), pa.array(tv.as_long(hashes)),
                    ],
                    ["item_id", "size", "fingerprint", "hash"],
                )

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(run, "item_id string, size long, fingerprint long, hash long")


def _document_hits(known: dict[int, np.ndarray], gram: int):
    """Task code: the windows of each document whose fingerprint is among the known ones, by window size."""
    sieve = {size: np.zeros(1 << 20, bool) for size in known}
    for size, prints in known.items():
        sieve[size][(prints >> np.uint64(44)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            starts, at = tv.runs(WORD[data], offsets)
            words = tv.hash_pieces(data, starts, WORD)
            hits = [np.zeros((0, 3), np.int64)]
            for size, prints in known.items():
                low = _fingerprints(words, size, gram)
                near = np.flatnonzero(sieve[size][(low >> np.uint64(44)).astype(np.int64)])
                near = near[np.isin(low[near], prints)]
                near = near[near + size <= at[np.searchsorted(at, near, side="right")]]  # within one document
                if len(near):
                    hashes = np.zeros(len(near), np.uint64)
                    for i in range(size):  # the hash of grams(), for these windows only
                        hashes = (hashes + words[near + i]) * tv._ODD
                    hits.append(np.stack([near, np.full(len(near), size), tv.as_long(tv.mix(hashes))], axis=1))
            found = np.concatenate(hits)
            found = found[np.argsort(found[:, 0], kind="stable")]
            cut = pa.array(np.searchsorted(found[:, 0], at).astype(np.int32))
            found[:, 0] -= at[np.searchsorted(at, found[:, 0], side="right") - 1]
            lists = [pa.ListArray.from_arrays(cut, pa.array(np.ascontiguousarray(found[:, c]))) for c in range(3)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(np.diff(at).astype(np.int64)), *lists],
                ["doc_id", "text_key", "n_words", "starts", "sizes", "windows"],
            )

    return run


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, items) for every row of ``documents``.

    ``n_hit`` counts the words that lie inside a window of an item, ``items`` lists the ids
    of the items found, as sorted strings.
    """
    windows = materialize(item_windows(benchmark, window, gram).distinct(), "item-windows")
    prints = windows.select("size", "fingerprint").distinct()
    blocks = max(1, -(-prints.count() // FINGERPRINTS))
    passes = []
    for block in range(blocks):
        table = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)) == block).toPandas()
        known = {int(size): np.sort(own["fingerprint"].to_numpy(np.int64).view(np.uint64)) for size, own in table.groupby("size")}
        passes.append(materialize(tv.map_texts(keyed(documents), _document_hits(known, gram), HITS), "document-hits"))

    key = ["doc_id", "text_key"]
    hits = passes[0]
    for more in passes[1:]:
        hits = hits.unionByName(more)
    hits = hits.where(F.size("starts") > 0).select(*key, F.explode(F.arrays_zip("starts", "sizes", "windows")).alias("h"))
    hits = hits.select(*key, F.col("h.starts").alias("start"), F.col("h.sizes").alias("size"), F.col("h.windows").alias("hash")).distinct()
    hits = materialize(hits.join(windows.select("size", "hash").distinct(), ["size", "hash"]), "window-hits")

    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"), F.greatest(a["upto"], s["end"]).alias("upto")
        ),
        lambda a: a["n"],
    )
    words = hits.groupBy(*key).agg(covered.alias("n_hit"))
    found = hits.select(*key, "size", "hash").distinct().join(windows.select("size", "hash", "item_id").distinct(), ["size", "hash"])
    items = found.groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    each = words.join(items, same(words, items)).select(words["doc_id"], words["text_key"], "n_hit", "items")
    base = passes[0].select(*key, "n_words")
    return base.join(each, same(base, each), "left").select(
        base["doc_id"], base["text_key"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    hit = contaminated_documents(documents, benchmark, window, gram).where("n_hit > 0").select("doc_id", "text_key").distinct()
    return join_findings(documents, materialize(hit, "contaminated"), "left_anti")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """How much of each document in ``folder`` repeats the benchmark, with a digest of the items found."""
    found = contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
