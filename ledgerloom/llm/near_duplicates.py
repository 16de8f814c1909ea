"""Near-duplicate documents by bottom-k sketches.

A document is the set of its distinct word shingles. Two documents are linked when
``size(A & B) >= threshold * size(A | B)``; a group is everything that links connect.

1. *Sketch.* One hash function orders all shingles; the ``k`` smallest of a document are
   its sketch. Documents with equal sets are one entry from here on.
2. *Inverted lists.* Documents are listed under their retained values, large ones under
   every three neighbouring values. Similar documents share many of these keys, so at least
   one is not among a document's most common ones (the prefix rule of similarity joins), and
   those are not listed. Common phrases and passages therefore make no lists.
3. *First links.* Each list proposes its first document to all others. The sketches of a
   pair estimate its similarity; each document's likeliest pair is verified on the full sets.
4. *Groups that still meet.* Where a list holds documents of several groups, those are held
   against each other, in blocks of bounded size that keep groups that meet together. No list
   is turned into all of its pairs, and no pair that could join two groups is left out.

Sets of up to ``k`` shingles are compared without error. For larger ones a pair exactly at
the threshold goes unseen with a probability below 1e-5 at the default ``k``.

Rows: a NULL or wordless text has an empty set, no links, and is its own group. Rows with
one ``doc_id`` are one document whose set is the smallest by digest; a NULL ``doc_id`` is
left out of the groups. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.llm.rows import bounded_broadcast
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import materialize

WORD = ~tv.byte_set((0x20, 0x20), (0x09, 0x0D))
BLOCK = 256  # documents whose sets a task holds at once, about
SHARED_TRIPLES = 8  # of 62 in sketches of 64 values; sets at 0.8 share fewer in about one case of 100,000
VISITS = 1024  # documents compared with one block by one task


def shared_values(k: int, threshold: float) -> int:
    """How many sketch values two sets at the threshold share, but for about 4.7 standard deviations."""
    return max(1, math.floor(k * threshold - 4.7 * math.sqrt(k * threshold * (1 - threshold))))


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sorted distinct shingle hashes of each document."""
    for rows, data, offsets in tv.chunks(batches):
        starts, at = tv.runs(WORD[data], offsets)
        words = tv.hash_pieces(data, starts, WORD)
        shingles = tv.grams(words, size)
        sets = []
        for a, z in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if z - a >= size:
                sets.append(np.unique(shingles[a : z - size + 1]))
            else:  # too few words for one shingle: the whole sequence is one
                sets.append(tv.grams(words[a:z], z - a) if z > a else words[:0])
        yield rows, sets


def _digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def sketches(documents: DataFrame, size: int, k: int) -> DataFrame:
    """(doc_id, n, digest, sketch) of every document; ``digest`` names the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, size):
            small = [tv.as_long(s[:k]) for s in sets]
            ends = np.cumsum([0, *map(len, small)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(small))),
                ],
                ["doc_id", "n", "digest", "sketch"],
            )

    return tv.map_texts(documents.select("doc_id", "text"), run, "doc_id long, n long, digest binary, sketch array<long>")


def full_sets(documents: DataFrame, size: int, chosen: DataFrame) -> DataFrame:
    """(doc_id, set) with the sorted shingle hashes as bytes, for the documents and digests in ``chosen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, size):
            whole = [s.tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array([_digest(s) for s in whole], pa.binary()), pa.array(whole, pa.binary())],
                ["doc_id", "digest", "set"],
            )

    found = tv.map_texts(documents.select("doc_id", "text"), run, "doc_id long, digest binary, set binary")
    once = found.join(bounded_broadcast(chosen.select("doc_id", "digest")), ["doc_id", "digest"], "left_semi")
    return once.select("doc_id", "set")


def _rare_keys(keyed: DataFrame, must_share: Column) -> DataFrame:
    """(value, doc_id): per document (doc_id, keys) the rarest keys, of which similar documents share one.

    Similar documents share at least ``must_share`` keys, so one of them is not among each
    document's ``must_share - 1`` most common. Keys that only one document has are left out.
    """
    postings = keyed.select("doc_id", F.size("keys").alias("held"), must_share.alias("must"), F.explode("keys").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    # Keys of one document come first in the order from rare to common, so they use up places.
    places = F.greatest(F.col("held") - F.col("must") + 1 - (F.col("held") - F.size("values")), F.lit(0))
    return (
        postings.join(common, "value")
        .groupBy("doc_id", "held", "must")
        .agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("values"))
        .select("doc_id", F.explode(F.slice("values", F.lit(1), places.cast("int"))).alias("v"))
        .select("v.value", "doc_id")
    )


def inverted_lists(sketched: DataFrame, k: int, threshold: float) -> DataFrame:
    """(value, doc_id): lists of documents that may be similar.

    Documents with more than ``k`` shingles are listed under every three neighbouring values
    of their sketches, which unrelated documents hardly ever share. Small sets are listed
    under single values, where the rule is exact. Sets of a size between, which can have
    partners of either kind, are listed both ways.
    """
    small = sketched.where(F.col("n") <= math.ceil(k / threshold)).select("doc_id", "n", F.col("sketch").alias("keys"))
    exact = F.ceil(F.col("n") * F.lit(threshold) - 1e-9)  # a set this small only has partners that fit into a sketch whole
    singles = _rare_keys(small, F.when(F.col("n") > math.floor(k * threshold), F.lit(shared_values(k, threshold))).otherwise(exact))
    three = F.transform(
        F.sequence(F.lit(0), F.lit(k - 3)), lambda i: F.xxhash64(F.get("sketch", i), F.get("sketch", i + 1), F.get("sketch", i + 2))
    )
    triples = _rare_keys(sketched.where(F.col("n") >= k).select("doc_id", three.alias("keys")), F.lit(SHARED_TRIPLES))
    return singles.unionByName(triples)


def _compare(threshold: float):
    """Task code: the hosts of a block come first; documents of different groups are held against each other."""
    scale = round(threshold * 10000)

    def links(docs: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], asking: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        owners, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        listed, owners, sizes = values[order], owners[order], np.array([len(s) for s in sets])
        for doc, group, own in asking:
            low = np.searchsorted(listed, own, "left")
            count = np.searchsorted(listed, own, "right") - low
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            both = np.bincount(owners[np.repeat(low, count) + step], minlength=len(docs))
            linked = np.flatnonzero((both * 10000 >= scale * (sizes + len(own) - both)) & (groups != group))
            for i in np.unique(groups[linked], return_index=True)[1]:  # one link joins the document to a whole group
                yield doc, int(docs[linked[i]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hosts, ready, found = None, [], None, []

        def settle() -> None:
            """Index the block's hosts and hold them against each other, except those of its largest group."""
            nonlocal ready
            docs, groups, sets = np.array([h[0] for h in hosts]), np.array([h[1] for h in hosts]), [h[2] for h in hosts]
            ready = (docs, groups, sets)
            names, sizes = np.unique(groups, return_counts=True)
            if len(names) > 1:
                found.extend(links(*ready, [h for h in hosts if h[1] != names[sizes.argmax()]]))

        for batch in batches:
            keys = zip(batch.column("block").to_pylist(), batch.column("salt").to_pylist(), strict=True)
            docs, groups, visits = (batch.column(c).to_pylist() for c in ("doc_id", "component", "visits"))
            sets, guests = batch.column("set"), []
            for i, key in enumerate(keys):
                if key != block:
                    if guests:
                        found.extend(links(*ready, guests))
                    if hosts and ready is None:
                        settle()
                    block, hosts, ready, guests = key, [], None, []
                values = np.frombuffer(sets[i].as_buffer(), np.uint64)
                if not visits[i]:
                    hosts.append((docs[i], groups[i], values.copy()))
                elif hosts:
                    if ready is None:
                        settle()
                    guests.append((docs[i], groups[i], values))
            if guests:
                found.extend(links(*ready, guests))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["src", "dst"])
            found.clear()
        if hosts and ready is None:
            settle()
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

    return run


def verified_links(hosts: DataFrame, visits: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """True links (src, dst) between documents of different components, at least one for each two that have any.

    ``hosts`` and ``visits`` are (block, doc_id, component): who is in a block, and who else is
    to be held against it. A block with very many visitors is copied for several tasks.
    """
    tasks = visits.groupBy("block").agg(F.ceil(F.count("*") / VISITS).cast("int").alias("tasks"))
    guests = visits.join(tasks, "block").select(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int").alias("salt"), "doc_id", "component", F.lit(True).alias("visits")
    )
    copies = hosts.join(tasks, "block", "left").select(
        "block", F.explode(F.sequence(F.lit(0), F.coalesce("tasks", F.lit(1)) - 1)).alias("salt"), "doc_id", "component", F.lit(False).alias("visits")
    )
    blocks = guests.unionByName(copies).join(sets, "doc_id").repartition("block", "salt").sortWithinPartitions("block", "salt", "visits")
    return tv.map_texts(blocks, _compare(threshold), "src long, dst long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8, k: int = 64) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document of (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links reach; ``kept`` marks that document.
    """
    rows = materialize(sketches(documents, shingle_words, k), "sketches")
    base = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("digest", "n")).alias("s")).select("doc_id", "s.*")
    same = rows.where("doc_id IS NOT NULL AND n > 0").join(base.withColumnsRenamed({"digest": "_digest", "n": "_n"}), "doc_id").where("digest = _digest")
    same = materialize(same.groupBy("digest", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "equal-sets")

    lists = materialize(inverted_lists(same, k, threshold), "lists")
    listed = materialize(lists.select("doc_id").distinct(), "listed")
    firsts = materialize(same.join(bounded_broadcast(listed), "doc_id"), "listed-sketches")
    sets = materialize(full_sets(documents.join(bounded_broadcast(listed), "doc_id", "left_semi"), shingle_words, firsts), "sets")

    # First links: each list proposes its first document to the others, if the sketches look alike.
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("block"))
    pairs = lists.join(heads, "value").where("doc_id != block").select("block", "doc_id").distinct()
    sketch = firsts.select("doc_id", "sketch")
    a, b = sketch.select(F.col("doc_id").alias("block"), F.col("sketch").alias("_a")), sketch.withColumnRenamed("sketch", "_b")
    either = F.slice(F.array_sort(F.array_union("_a", "_b")), 1, k)
    alike = F.size(F.array_intersect(F.array_intersect("_a", "_b"), either)) / F.size(either)
    likely = threshold - 5 * math.sqrt(threshold * (1 - threshold) / k)
    pairs = pairs.join(a, "block").join(b, "doc_id").select("block", "doc_id", alike.alias("alike")).where(F.col("alike") >= likely)
    pairs = materialize(pairs.groupBy("doc_id").agg(F.max_by("block", F.struct("alike", "block")).alias("block")), "pairs")
    heads = pairs.select("block", F.col("block").alias("doc_id"), F.col("block").alias("component")).distinct()
    links = verified_links(heads, pairs.select("block", "doc_id", F.col("doc_id").alias("component")), sets, threshold)
    groups = connected_components(links.unionByName(listed.select(F.col("doc_id").alias("src"), F.col("doc_id").alias("dst"))))
    groups = groups.withColumnRenamed("node", "doc_id")

    # Lists in which several groups meet. A group's home is the largest one that it meets.
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    ranked = materialize(groups.join(sizes, "component").select("doc_id", "component", "size", F.struct(-F.col("size"), F.col("component")).alias("rank")), "groups")
    there = lists.join(ranked, "doc_id")
    mixed = there.groupBy("value").agg(F.min("rank").alias("top"), F.max("rank").alias("_low")).where("top != _low").select("value", "top")
    there = materialize(there.join(mixed, "value"), "meeting")
    homes = materialize(there.groupBy("component", "size").agg(F.min("top.component").alias("home")), "homes")
    parts = homes.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK).alias("parts"))
    block = F.struct("home", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"))
    hosts = materialize(ranked.join(homes.drop("size"), "component").join(parts, "home").select(block.alias("block"), "doc_id", "component"), "hosts")
    # Of two groups that meet in a list at least one is not its largest; that one visits the other's home.
    smaller = there.where("rank != top").select("value", "component").distinct()
    met = smaller.join(there.join(homes.drop("size"), "component").select("value", "home").distinct(), "value").select("component", "home").distinct()
    visits = hosts.join(met, "component").join(parts, "home").select(
        "doc_id", "component", F.col("block").alias("_own"), "home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    visits = visits.select(F.struct("home", "part").alias("block"), "doc_id", "component", "_own").where("block != _own").drop("_own")
    more = verified_links(hosts, materialize(visits, "visits"), sets, threshold)
    ends = [groups.select(F.col("doc_id").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")]
    joined = connected_components(more.join(ends[0], "src").join(ends[1], "dst"), "_src", "_dst")
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("_all"))
    final = groups.join(joined, "component", "left").select("doc_id", F.coalesce("_all", "component").alias("_group"))

    # Documents with equal sets share the group of their first one.
    label = same.select("doc_id", "digest").join(final, "doc_id", "left").select("digest", F.coalesce("_group", "doc_id").alias("_group"))
    component = F.coalesce("_group", "doc_id")
    return base.join(label, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without those that repeat an earlier one, with all their columns.

    Of each group the document with the smallest id stays. Rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    repeats = materialize(groups.where("NOT kept").select(F.col("doc_id").alias("__repeat")), "repeats")
    return documents.join(bounded_broadcast(repeats), F.col("doc_id").cast("long") == F.col("__repeat"), "left_anti")

def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in ``folder``, on two-word shingles at 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
