"""Removal of repeated passages with suffix arrays.

A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document
with a smaller id, or further up in the same one. Texts are UTF-8; matches stay within one.

1. *Candidates.* Each window of ``length`` bytes is keyed by the smallest hash of its 32-byte
   grams. Equal windows have equal keys, and neighbouring windows mostly share one, so a text
   has few keys. Only windows whose key occurs elsewhere can be repeated.
2. *Shards.* Each task sorts all suffixes of its candidate passages (Larsson-Sadakane: ranks
   by the first 8 bytes, refined by doubling where they tie), measures common prefixes in text
   order as Kasai does, and so finds the repeats within its shard. A passage that many
   documents share leaves a shard once.
3. *Merge.* Of equal passages from several shards the first is found by a minimum, and the
   others are repeats. The different ones meet by key, in document order. The windows seen so
   far are kept sorted, and later ones are looked up in them by binary search. A common phrase
   can give one key to very many different windows; those meet one by one, by their own hash.

Rows: a missing text is empty. Rows are ordered by id (NULL first), then by a hash of the
text; fully equal rows are one document and get equal results. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.llm.rows import bounded_broadcast, keyed
from ledgerloom.session import materialize

GRAM = 32
CROWDED = 50_000  # windows of one key that a merge task holds at most
RUNS = "doc_id long, text_key long, start long, n long"


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: (document, start in the bytes, number of windows, key, times).

    ``times`` says how often the gram behind the key occurs in the run; from 2 on the run can repeat itself.
    """
    empty = np.zeros(0, np.int64)
    nothing = empty, empty, empty, np.zeros(0, np.uint64), empty
    if len(data) < length:
        return nothing
    grams, size = tv._BYTE_VALUES[data], 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 2**64)) + grams[size:]
        size *= 2
    grams = tv.mix(grams)
    low, width, wide = grams, 1, length - GRAM + 1
    while 2 * width <= wide:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < wide:
        low = np.minimum(low[: len(data) - length + 1], low[wide - width :][: len(data) - length + 1])
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    document = np.repeat(np.arange(len(counts)), counts)
    windows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[document]
    if not len(windows):
        return nothing
    keys = low[windows]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (document[1:] != document[:-1])]))
    start, n, keys = windows[new], np.diff(np.append(new, len(keys))), keys[new]
    sieve = np.zeros(1 << 20, bool)
    sieve[(keys >> np.uint64(44)).astype(np.int64)] = True
    near = np.flatnonzero(sieve[(grams >> np.uint64(44)).astype(np.int64)])
    first = np.searchsorted(near, start)
    count = np.searchsorted(near, start + n + wide - 1) - first
    at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    times = np.add.reduceat((grams[near[at]] == np.repeat(keys, count)).astype(np.int64), np.cumsum(count) - count)
    return document[new], start, n, keys, times


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All suffixes in order, by refining ranks where they tie."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + n]
    order = np.argsort(first)
    new = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))  # a group's rank is the place of its first member
    h = 8
    while h < n:
        tied = ~new | np.append(~new[1:], False)
        places = np.flatnonzero(tied)
        if not len(places):
            break
        members = order[places]
        follow = np.where(members + h < n, rank[np.minimum(members + h, n - 1)] + 1, 0)
        again = np.argsort(rank[members] * (n + 1) + follow)
        members, follow = members[again], follow[again]
        group = rank[members]
        order[places] = members
        new[places] = np.concatenate([[True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])])
        rank[members] = np.maximum.accumulate(np.where(new[places], places, 0))
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in ``order``.

    Kasai's rule: going one byte on in the text, the shared length falls by at most one. Every
    eighth suffix is compared from its start; the seven after each follow from it, all at once.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    for lane in range(min(8, n)):
        at = np.arange(lane, n, 8)
        size = np.maximum(shared[at - 1] - 1, 0) if lane else np.zeros(len(at), np.int64)
        active = np.flatnonzero(before[at] >= 0)
        size[before[at] < 0] = 0
        while len(active):
            a, b = at[active] + size[active], before[at[active]] + size[active]
            go = (size[active] < most) & (np.maximum(a, b) < n)
            go &= text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)]
            active = active[go]
            size[active] += 1
        shared[at] = size
    return shared


def _candidates(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in tv.chunks(batches):
        document, start, n, key, times = window_runs(data, offsets, length)
        which = pa.array(document)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(which), rows.column("text_key").take(which), pa.array(start - offsets[document]), pa.array(n), pa.array(tv.as_long(key)), pa.array(times)],
            ["doc_id", "text_key", "start", "n", "key", "times"],
        )


def _shard(length: int):
    """Task code: repeats within the task's candidate passages, and what is left for the merge."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            inside = np.zeros(len(data) + 1, np.int64)  # marks candidate windows by their starts
            spans = rows.column("spans")
            begin = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
            np.add.at(inside, begin + spans.flatten().field("first").to_numpy(), 1)
            np.add.at(inside, begin + spans.flatten().field("end").to_numpy(), -1)
            starts = np.cumsum(inside[:-1]) > 0
            covered = np.zeros(len(data) + 1, np.int64)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], starts.astype(np.int8), [0]])))
            np.add.at(covered, edges[::2], 1)
            np.add.at(covered, edges[1::2] + length - 1, -1)
            place = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            text = data[place]
            order = suffix_array(text)
            shared = common_prefixes(text, order, length)
            same = np.cumsum(np.concatenate([[True], shared[order[1:]] < length]))  # classes of equal windows
            valid = starts[place[order]]
            at, same = place[order][valid], same[valid]
            ids, keys = rows.column("doc_id"), rows.column("text_key").to_numpy()
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            turn = np.empty(len(keys), np.int64)
            turn[np.lexsort((keys, ids.fill_null(0).to_numpy(), known))] = np.arange(len(keys))
            document = np.searchsorted(offsets, at, side="right") - 1
            sizes = np.zeros(len(keys) + 1, np.int64)
            sizes[turn + 1] = np.diff(offsets)
            place = np.cumsum(sizes)[turn[document]] + at - offsets[document]  # in document order
            repeated = np.zeros(len(data) + 1, bool)
            if len(at):
                first = np.flatnonzero(np.diff(same, prepend=-1))
                repeated[at[place != np.repeat(np.minimum.reduceat(place, first), np.diff(first, append=len(same)))]] = True

            edge = np.diff(np.concatenate([[0], repeated.astype(np.int8)]))
            edge_at, stop_at = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            which = np.searchsorted(offsets, edge_at, side="right") - 1
            # Runs may not pass from one document to the next: the last window of a text starts before its end.
            own, start, n, key, _ = window_runs(data, offsets, length)
            # Only the first copy of a window in this shard goes on.
            left = starts[start]
            own, start, n, key = own[left], start[left], n[left], key[left]
            run_of = np.full(len(data) + 2, -1)  # by byte, with one more on either side
            run_of[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n) + 1] = np.repeat(np.arange(len(n)), n)
            run_of[1:][repeated] = -1
            begins = np.flatnonzero((run_of[1:-1] >= 0) & (run_of[1:-1] != run_of[:-2]))
            ends = np.flatnonzero((run_of[1:-1] >= 0) & (run_of[1:-1] != run_of[2:])) + 1
            of = run_of[begins + 1]
            own, start, n, key = own[of], begins, ends - begins, key[of]
            both = np.concatenate([which, own])
            texts = [None] * len(which) + [data[a : a + k + length - 1].tobytes() for a, k in zip(start.tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(both)), rows.column("text_key").take(pa.array(both)),
                    pa.array(np.concatenate([edge_at, start]) - offsets[both]), pa.array(np.concatenate([stop_at - edge_at, n])),
                    pa.array([None] * len(which) + tv.as_long(key).tolist(), pa.int64()), pa.array(texts, pa.binary()),
                ],
                ["doc_id", "text_key", "start", "n", "key", "bytes"],
            )

    return run


def _cut_out(length: int):
    """Task code: the bytes of the passages that each document is to give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            wanted = rows.column("passages")
            which = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            start, n, key, crowded = wanted.flatten().flatten()
            begin = offsets[which] + start.to_numpy()
            end = begin + n.to_numpy() + length - 1
            texts = pa.array([data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(which)), rows.column("text_key").take(pa.array(which)), start, n, key, crowded, texts],
                ["doc_id", "text_key", "start", "n", "key", "_crowded", "bytes"],
            )

    return run


def _merge(length: int):
    """Task code: rows come by key, in document order; later copies of windows are repeats.

    Windows that recur within one document were found in its shard already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, texts, windows, pending = None, set(), [], []
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "text_key", "start", "n", "key", "bytes")]
            for doc, text_key, start, n, now, text in zip(*columns, strict=True):
                if now != key:
                    key, texts, windows, pending = now, set(), [], []
                if text in texts:  # the whole run is known
                    out.append((doc, text_key, start, n))
                    continue
                texts.add(text)
                if len(texts) == 1:
                    pending = [text]
                    continue
                if pending:
                    windows = sorted({pending[0][i : i + length] for i in range(len(pending[0]) - length + 1)})
                    pending = []
                since = None  # neighbouring known windows leave as one run
                for i in range(n):
                    window = text[i : i + length]
                    found = bisect_left(windows, window)
                    if found < len(windows) and windows[found] == window:
                        since = i if since is None else since
                        continue
                    windows.insert(found, window)
                    if since is not None:
                        out.append((doc, text_key, start + since, i - since))
                        since = None
                if since is not None:
                    out.append((doc, text_key, start + since, n - since))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "start", "n"])

    return run


def _crowded_repeats(runs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, start, n): later copies of windows, each of which meets its equals by its own hash."""
    each = runs.select("doc_id", "text_key", "start", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"))
    window = F.unhex(F.md5(F.substr("bytes", (F.col("i") + 1).cast("int"), F.lit(length))))
    each = each.select("doc_id", "text_key", (F.col("start") + F.col("i")).alias("start"), F.lit(1).cast("long").alias("n"), window.alias("window"))
    return _later_copies(each, ["window"])


def _later_copies(rows: DataFrame, same: list[str]) -> DataFrame:
    """(doc_id, text_key, start, n) of the rows that equal an earlier one in the columns ``same``."""
    place = F.struct("doc_id", "text_key", "start")
    firsts = rows.groupBy(same).agg(F.min(place).alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    return rows.join(firsts, same).where(~place.eqNullSafe(F.col("_first"))).select("doc_id", "text_key", "start", "n")


def _shared_keys(runs: DataFrame) -> DataFrame:
    """(key, _crowded) of the keys that different passages have, and whether their windows are too many for one task.

    Where a key has one passage, its copies are found already and nothing else can hold its windows.
    """
    passages = runs.groupBy("key", "passage").agg(F.max("n").alias("n"))
    sizes = passages.groupBy("key").agg(F.sum("n").alias("_n"), F.count("*").alias("_passages"))
    return sizes.where("_passages > 1").select("key", (F.col("_n") > CROWDED).alias("_crowded"))


def repeated_windows(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, text_key, start, n): runs of windows that occur earlier; may overlap."""
    texts = keyed(documents)
    runs = texts.mapInArrow(lambda batches: _candidates(batches, length), RUNS + ", key long, times long")
    common = materialize(runs.groupBy("key").agg(F.sum("times").alias("_n")).where("_n > 1").select("key"), "repeated-keys")
    near = runs.join(common, "key").groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "n"))).alias("runs"))
    # Neighbouring runs become one span.
    span = lambda first, end: F.struct(first.cast("long").alias("first"), end.cast("long").alias("end"))
    joined = F.aggregate(
        "runs", F.array().cast("array<struct<first:bigint,end:bigint>>"),
        lambda spans, r: F.when(
            F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(-1)) == r["start"],
            F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(span(F.get(spans, F.size(spans) - 1)["first"], r["start"] + r["n"]))),
        ).otherwise(F.concat(spans, F.array(span(r["start"], r["start"] + r["n"])))),
    )
    near = materialize(near.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), joined.alias("spans")), "candidate-spans")
    # Equal rows are one document: only one of them may stand in a shard.
    copies = materialize(texts.groupBy("doc_id", "text_key").count().where("count > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "equal-rows")
    some_equal = not copies.isEmpty()

    def documents_of(findings: DataFrame) -> DataFrame:
        """The documents that ``findings`` (_id, _key, ...) names, with what it says of them."""
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        named = texts.join(bounded_broadcast(findings), same).drop("_id", "_key")
        if not some_equal:
            return named
        once = named.join(copies, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
        return named.join(copies, same, "left_anti").unionByName(once)

    # Neighbouring passages overlap, so their bytes are several times the text. Only those that are merged are cut out, once they are known.
    shards = tv.map_texts(documents_of(near), _shard(length), RUNS + ", key long, bytes binary")
    shards = materialize(shards.withColumn("passage", F.xxhash64("bytes")).drop("bytes"), "shards")
    found = shards.where("key IS NULL").select("doc_id", "text_key", "start", "n")
    rest = shards.where("key IS NOT NULL")
    found = materialize(found.unionByName(_later_copies(rest, ["key", "passage"])), "copies")
    shared = materialize(_shared_keys(rest), "shared-keys")
    # The first of equal passages.
    different = rest.join(bounded_broadcast(shared), "key").groupBy("key", "passage", "_crowded").agg(F.min(F.struct("doc_id", "text_key", "start", "n")).alias("first"))
    different = different.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")).agg(F.collect_list(F.struct("first.start", "first.n", "key", "_crowded")).alias("passages"))
    different = tv.map_texts(documents_of(materialize(different, "different-passages")), _cut_out(length), RUNS + ", key long, _crowded boolean, bytes binary")
    different = materialize(different, "passages")
    crowded = different.where("_crowded")
    if not crowded.isEmpty():
        found = found.unionByName(_crowded_repeats(crowded, length))
    rest = different.where("NOT _crowded").drop("_crowded").repartition("key").sortWithinPartitions("key", "doc_id", "text_key", "start")
    return found.unionByName(rest.mapInArrow(_merge(length), RUNS))


def without_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): sizes in bytes, maximal removed runs, and the bytes left."""
    runs = repeated_windows(documents, length).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    runs = materialize(runs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "runs"), "repeated-windows")
    marked = keyed(documents).join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").drop("_id", "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            out = []
            for i, spans in enumerate(rows.column("runs").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                for run in spans or ():
                    edges[run["start"]] += 1
                    edges[run["start"] + run["n"] + length - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                begins = gone & ~np.concatenate([[False], gone[:-1]]) if len(gone) else gone
                out.append((len(text), int(gone.sum()), int(begins.sum()), text[~gone].tobytes()))
            sizes = [pa.array([o[c] for o in out], pa.int64()) for c in range(3)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *sizes, pa.array([o[3] for o in out], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_removal(spark, folder: str) -> DataFrame:
    """What removal of repeated strings of 100 bytes leaves of every document in ``folder``."""
    out = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
