"""Compression of vectors to short codes, with metric trees that make exact clustering cheap.

Each vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of that part (product quantisation). Codebooks are refined by k-means in
whole numbers, so results are the same on every cluster and for every order of rows.

1. *Trees.* Tasks cut their rows into shards and arrange each part of a shard in balls. As in
   the anchors hierarchy they start in the middle: about sqrt(n) anchors share out the points,
   each anchor's points are divided further in the same way, and anchors are joined upwards,
   the pair with the smallest common ball first. Balls keep the sum and number of their points.
   Trees are written once and serve all rounds.
2. *Rounds.* A ball is asked with a list of entries that may be nearest to its points. Entries
   that lie beyond another one for the whole ball leave the list, and the balls inside inherit
   it. Once one entry is left it owns the ball, whose sum and number count for it at once.
   Only points in leaves that are still disputed are compared one by one.

The driver holds codebooks and their sums, ``entries`` vectors in all, whatever the table's size.

Rows: vectors that are NULL, hold a NULL, infinite or undefined component, or are of another
length than most take no part; nor does any if that length can't be cut evenly. Rows that share
an id are coded each on its own. Whole numbers are exact for components up to about 10,000 in
size. With fewer vectors than entries the codebooks are shorter. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SHARD = 4096  # vectors in one tree
LEAF = 32
SCALE = 1024
TREE = ["order", "first", "last", "below", "centre", "radius", "sums"]
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _ball(points: np.ndarray) -> tuple[np.ndarray, float]:
    centre = points.mean(axis=0)
    return centre, float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))


def share_out(points: np.ndarray) -> np.ndarray:
    """Number of the anchor that owns each point; a new anchor is the point farthest from its own, and takes what is nearer to it."""
    owner, near = np.zeros(len(points), np.int64), ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, int(np.ceil(np.sqrt(len(points))))):
        far = int(near.argmax())
        if near[far] == 0:
            break
        apart = ((points - points[far]) ** 2).sum(axis=1)
        taken = apart < near
        owner[taken], near[taken] = anchor, apart[taken]
    return owner


class MetricTree:
    """Balls over ``points``; ball 0 holds all. ``below`` lists each ball's two halves, or -1 for a leaf."""

    def __init__(self, points: np.ndarray):
        self.order = np.zeros(0, np.int64)
        nested = self._grow(points, np.arange(len(points)))
        order: list[np.ndarray] = []
        rows: list[list] = []
        stack, at = [(nested, None)], 0
        while stack:  # a ball's points stand next to each other
            (members, halves), parent = stack.pop()
            if parent is not None:
                rows[parent[0]][2 + parent[1]] = len(rows)
            rows.append([at, at + len(members), -1, -1])
            if halves:
                stack += [(halves[1], (len(rows) - 1, 1)), (halves[0], (len(rows) - 1, 0))]
            else:
                order.append(members)
                at += len(members)
        self.order = np.concatenate(order)
        table = np.array(rows, np.int64)
        self.first, self.last, self.below = table[:, 0], table[:, 1], table[:, 2:]
        balls = [points[self.order[a:z]] for a, z in zip(self.first, self.last, strict=True)]
        shapes = [_ball(b) for b in balls]
        self.centre, self.radius = np.array([s[0] for s in shapes]), np.array([s[1] for s in shapes])
        self.sums = np.array([b.sum(axis=0) for b in balls])

    def _grow(self, points: np.ndarray, members: np.ndarray) -> tuple:
        """(members, None) for a leaf, else (members, (half, half))."""
        if len(members) <= LEAF:
            return members, None
        owner = share_out(points[members])
        groups = [members[owner == a] for a in np.unique(owner)]
        if len(groups) == 1:
            return members, None
        parts = [self._grow(points, g) for g in groups]
        shapes = [_ball(points[g]) for g in groups]
        centres, radii = np.array([s[0] for s in shapes]), np.array([s[1] for s in shapes])
        sizes = np.array([len(g) for g in groups], np.float64)

        def joint(i: int) -> np.ndarray:
            """Radius of a ball around both, for every other ball."""
            apart = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1))
            both = np.maximum(np.maximum(radii, radii[i]), (apart + radii + radii[i]) / 2)
            both[i] = np.inf
            return np.where(np.isfinite(radii), both, np.inf)

        costs = np.array([joint(i) for i in range(len(parts))])
        for _ in range(len(parts) - 1):
            i, j = divmod(int(costs.argmin()), len(parts))
            radii[i] = costs[i, j]
            centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
            sizes[i] += sizes[j]
            parts[i] = np.concatenate([parts[i][0], parts[j][0]]), (parts[i], parts[j])
            radii[j] = np.inf
            costs[j], costs[:, j] = np.inf, np.inf
            costs[i] = costs[:, i] = joint(i)
        return parts[i]


def nearest_entries(tree: dict[str, np.ndarray], points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point (ties to the lower number), and the sums and numbers of points per entry."""
    codes = np.zeros(len(points), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    norms = (entries**2).sum(axis=1)
    gaps = np.sqrt(np.maximum(norms[:, None] + norms - 2 * entries @ entries.T, 0))  # between entries
    stack = [(0, np.arange(len(entries)))]
    while stack:
        ball, asked = stack.pop()
        members = tree["order"][tree["first"][ball] : tree["last"][ball]]
        if len(asked) > 1:
            apart = ((entries[asked] - tree["centre"][ball]) ** 2).sum(axis=1)
            best = int(apart.argmin())
            # The ball lies wholly on the best entry's side of the plane between the two.
            beyond = apart - apart[best] > 2 * gaps[asked, asked[best]] * (tree["radius"][ball] * (1 + 1e-9) + 1e-6)
            asked = asked[~beyond]
        if len(asked) == 1:
            codes[members] = asked[0]
            sums[asked[0]] += tree["sums"][ball].astype(np.int64)
            counts[asked[0]] += len(members)
        elif tree["below"][ball, 0] >= 0:
            stack += [(int(half), asked) for half in tree["below"][ball]]
        else:
            own = points[members]
            chosen = asked[(norms[asked] - 2 * own @ entries[asked].T).argmin(axis=1)]  # whole numbers, so ties are exact
            codes[members] = chosen
            np.add.at(sums, chosen, own.astype(np.int64))
            np.add.at(counts, chosen, 1)
    return codes, sums, counts


def _trees(parts: int):
    """Task code: shards of the rows with a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SHARD):
                rows = batch.slice(at, SHARD)
                values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                points = np.floor(values * SCALE).reshape(len(rows), -1)
                trees = [MetricTree(p) for p in np.split(points, parts, axis=1)]
                columns = [pa.array([[np.ascontiguousarray(getattr(t, name)).tobytes() for t in trees]], pa.list_(pa.binary())) for name in TREE]
                whole = [pa.array([rows.column(c).to_pylist()], pa.list_(k)) for c, k in (("vec_id", pa.int64()), ("label", pa.string()))]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([points.tobytes()], pa.binary()), *columns], ["vec_ids", "labels", "points", *TREE])

    return run


def _shards(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[dict[str, np.ndarray]]]]:
    """(row, points, trees) of every written shard."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            points = np.frombuffer(row.column("points")[0].as_buffer(), np.float64).reshape(len(row.column("vec_ids")[0]), -1)
            trees = []
            for part in range(parts):
                raw = {name: np.frombuffer(row.column(name)[0][part].as_buffer(), np.float64 if name in ("centre", "radius", "sums") else np.int64) for name in TREE}
                trees.append(raw | {name: raw[name].reshape(len(raw["first"]), -1) for name in ("below", "centre", "sums")})
            yield row, points, trees


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """A shard is a row of a few MB; tasks should get only some of them in one Arrow batch."""
    usual = spark.conf.get(BATCH)
    spark.conf.set(BATCH, "8")
    try:
        yield
    finally:
        spark.conf.set(BATCH, usual)


def _refined(shards: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, position) after one round of k-means."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, points, trees in _shards(batches, parts):
            for part, (tree, own) in enumerate(zip(trees, np.split(points, parts, axis=1), strict=True)):
                _, s, n = nearest_entries(tree, own, books[part])
                sums[part] += s
                counts[part] += n
        part, entry = np.nonzero(counts)
        place = np.arange(books.shape[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, len(place))), pa.array(np.repeat(entry, len(place))), pa.array(np.tile(place, len(part))),
             pa.array(sums[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], len(place)))],
            ["part", "entry", "place", "total", "n"],
        )

    found = shards.mapInArrow(run, "part long, entry long, place long, total long, n long")
    rows = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    new = books.copy()
    new[rows["part"], rows["entry"], rows["place"]] = rows["total"].to_numpy(np.int64) // rows["n"].to_numpy(np.int64)
    return new


def coded_vectors(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, codes, error), codebooks): codes are entry numbers by part, the error is a squared distance in 1/1024ths."""
    spark = embeddings.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", bad) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n").first()
    if usual is None or usual["n"] % parts:
        return spark.createDataFrame([], "vec_id long, label string, codes array<int>, error long"), np.zeros((parts, 0, 0))
    rows = rows.where(F.size("vector") == usual["n"])
    start = np.array([r["vector"] for r in rows.orderBy("vec_id", "vector").limit(entries).collect()])
    books = np.stack(np.split(np.floor(start * SCALE), parts, axis=1))
    kinds = "vec_ids array<long>, labels array<string>, points binary, " + ", ".join(f"`{name}` array<binary>" for name in TREE)
    shards = materialize(rows.mapInArrow(_trees(parts), kinds), "vector-trees")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, trees in _shards(batches, parts):
            error, codes = np.zeros(len(points), np.int64), []
            for tree, own, book in zip(trees, np.split(points, parts, axis=1), books, strict=True):
                codes.append(nearest_entries(tree, own, book)[0])
                error += ((own - book[codes[-1]]) ** 2).sum(axis=1).astype(np.int64)
            flat = pa.array(np.stack(codes, axis=1).ravel().astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1, dtype=np.int32) * parts), flat)
            yield pa.RecordBatch.from_arrays([row.column("vec_ids").flatten(), row.column("labels").flatten(), lists, pa.array(error)], ["vec_id", "label", "codes", "error"])

    with _few_rows_at_once(spark):
        for _ in range(rounds):
            books = _refined(shards, books)
        return materialize(shards.mapInArrow(assign, "vec_id long, label string, codes array<int>, error long"), "vector-codes"), books


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors in ``folder``, with their errors and a digest of the codebooks."""
    coded, books = coded_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
