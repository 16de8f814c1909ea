"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few random directions, shifted, and ordered along a Hilbert
curve; several such orderings are made. Each is range-partitioned and cut into blocks of
neighbouring keys. A query is held against the blocks within a window around its own place
in every ordering, and the best candidates of all windows are merged. Similarity is the
inner product of the original vectors in double precision.

The window is measured, not guessed: for a bounded sample of queries the true neighbours are
found among all vectors, and the window becomes the smallest that would have found the share
``recall`` of them. So is the number of orderings that are searched: the one whose windows hold
the fewest vectors. Clustered data need narrow windows in several orderings; vectors without any
structure, whose neighbours are hardly nearer than all others, need one wide window.

Rows: vectors that are NULL, zero, of another length than most, or hold a NULL, infinite or
undefined component take no part. Of rows that share an id the smallest vector counts. Fewer candidates than asked for
are all returned. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

DIRECTIONS, BITS = 4, 12  # of the curve
ORDERINGS = 10
BLOCK = 2048  # vectors that a task compares at once, at least
VALUES = 1 << 21  # components of the vectors that it holds, at most
SCORES, PAIRS, GROUPED = 1 << 21, 1 << 15, 32  # scores and exact products made at once; scores of which the best is taken first
TURNS = 4  # tasks per shuffle partition, at most
SAMPLE = 200  # queries, at most, whose true neighbours set the window
FOUND = "query_id long, ids array<long>, scores array<double>"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below 2**bits."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the sub-cubes
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(turned, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip = np.where((x[-1] & q) != 0, flip ^ (q - 1), flip)
        q >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for value in x:
            key = (key << 1) | (((value ^ flip) >> bit) & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = rows.where(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def curve_orders(vectors: DataFrame, orderings: int) -> DataFrame:
    """(ordering, vec_id, place): the place of every vector in each ordering, from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            for ordering in range(orderings):
                draw = np.random.default_rng(ordering)
                axes = np.linalg.qr(draw.standard_normal((points.shape[1], min(DIRECTIONS, points.shape[1]))))[0]
                shifted = (points @ axes + 1) / 4 + draw.random(axes.shape[1]) / 2  # within 0 and 1
                keys = hilbert_keys(np.minimum(shifted * 2**BITS, 2**BITS - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), ordering, np.int32)), pa.array(keys), batch.column("vec_id")], ["ordering", "key", "vec_id"]
                )

    keys = vectors.mapInArrow(run, "ordering int, key long, vec_id long")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(keys.repartitionByRange(parts, "ordering", "key", "vec_id").withColumn("part", F.spark_partition_id()), "curve-keys")
    # A part can hold the end of one ordering and the start of the next; places count per ordering.
    sizes = ranged.groupBy("ordering", "part").count()
    before = F.sum("count").over(Window.partitionBy("ordering").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("ordering", "part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("part", "ordering").orderBy("key", "vec_id"))
    return ranged.withColumn("number", number).join(F.broadcast(offsets), ["ordering", "part"]).select(
        "ordering", "vec_id", (F.col("before") + F.col("number") - 1).alias("place")
    )


def _best(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The k nearest of the vectors for each query, the query itself left out.

    A matrix product in single precision only selects, with room for its error; the scores are
    summed anew pair by pair in double precision, so that a pair has one score wherever it is found.
    """
    own, longest = np.sqrt(np.einsum("ij,ij->i", queries, queries)), np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
    asked, held = (queries / np.where(own > 0, own, 1)[:, None]).astype(np.float32), (vectors / (longest or 1)).astype(np.float32)
    slack = 4 * queries.shape[1] * np.finfo(np.float32).eps
    order = np.argsort(ids)
    own = np.searchsorted(ids, query_ids, sorter=order)
    own = order[np.minimum(own, len(ids) - 1)]
    step, group = max(1, SCORES // len(ids)), len(ids) // GROUPED
    counts, found, values = [], [], []
    for a in range(0, len(queries), step):
        scores = asked[a : a + step] @ held.T
        itself = np.flatnonzero(ids[own[a : a + step]] == query_ids[a : a + step])
        scores[itself, own[a : a + step][itself]] = -np.inf
        least = np.full(len(scores), np.finfo(np.float32).min)
        if group >= k:  # k groups have a member as near as the k-th best maximum, so the k nearest are no farther
            most = scores[:, : group * GROUPED].reshape(len(scores), GROUPED, group).max(axis=1)
            least = np.maximum(least, np.partition(most, group - k, axis=1)[:, group - k] - slack)
        row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
        exact = np.concatenate([(vectors[column[i : i + PAIRS]] * queries[a + row[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(row), PAIRS)] or [np.zeros(0)])
        best = np.lexsort((ids[column], -exact, row))
        many = np.bincount(row, minlength=len(scores))
        best = best[np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) < k]
        counts.append(np.minimum(many, k))
        found.append(ids[column[best]])
        values.append(exact[best])
    ends = pa.array(np.concatenate([[0], *counts]).cumsum(), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (found, values)]
    return pa.RecordBatch.from_arrays([pa.array(query_ids), *lists], ["query_id", "ids", "scores"])


def _merged(found: DataFrame, k: int, times: int = 1) -> DataFrame:
    """(query_id, best): the k best different candidates, each found ``times`` times at most, as (score negated, vec_id), nearest first."""
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda c: F.struct((-c["scores"]).alias("far"), c["ids"].alias("vec_id")))
    several = found.select("query_id", pairs.alias("pairs")).groupBy("query_id").agg(F.flatten(F.collect_list("pairs")).alias("pairs"))
    return several.select("query_id", F.slice(F.array_distinct(F.slice(F.array_sort("pairs"), 1, k * times)), 1, k).alias("best"))


def true_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, best) over all vectors, for a bounded number of queries that every task holds."""
    asked = queries.toPandas()
    points, ids = np.array(asked["vector"].tolist(), np.float64), asked["vec_id"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _best(points, ids, batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), k)

    return _merged(vectors.mapInArrow(run, FOUND), k)


def measured_search(vectors: DataFrame, places: DataFrame, is_query: Column, k: int, recall: float) -> tuple[int, int]:
    """(orderings, window) that need the fewest comparisons.

    The window is the number of places to either side of a query that hold the share ``recall``
    of its true neighbours in some of the first so many orderings.
    """
    sample = vectors.where(is_query).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    pairs = true_neighbours(vectors, sample, k).select("query_id", F.explode("best.vec_id").alias("vec_id"))
    pairs = F.broadcast(materialize(pairs, "true-neighbours"))  # at most SAMPLE * k rows
    near = places.join(pairs, "vec_id").withColumnRenamed("place", "_place")
    own = places.join(F.broadcast(pairs.select("query_id").distinct()), F.col("vec_id") == F.col("query_id")).select("query_id", "ordering", "place")
    so_far = Window.partitionBy("query_id", "vec_id").orderBy("ordering")
    apart = near.join(own, ["query_id", "ordering"]).select("ordering", F.min(F.abs(F.col("place") - F.col("_place"))).over(so_far).alias("apart"))
    windows = apart.groupBy("ordering").agg(F.percentile("apart", F.lit(recall)).alias("apart")).collect()  # a row per ordering
    rows = (places.agg(F.max("place")).first()[0] or 0) + 1
    choices = [(r["ordering"] + 1, int(r["apart"]) + 1) for r in windows]
    return min(choices, key=lambda c: (c[0] * min(rows, 2 * c[1] + BLOCK), c), default=(1, 1))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, orderings: int = ORDERINGS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for every row where ``is_query`` holds."""
    vectors = materialize(usable_vectors(embeddings), "vectors")
    one = vectors.where(is_query).select(F.size("vector")).first()
    if one is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    places = materialize(curve_orders(vectors, orderings), "places")
    orderings, window = measured_search(vectors, places, is_query, k, recall)
    places = places.where(F.col("ordering") < orderings)
    # Wide windows take large blocks, so that a query goes to few of them.
    size = max(BLOCK, min(window // 8, VALUES // one[0]))
    block = (F.col("place") / size).cast("long")
    hosts = places.join(vectors, "vec_id").select("ordering", block.alias("block"), "vec_id", F.lit(False).alias("asks"), "vector")
    last = places.agg(F.max("place")).first()[0] or 0
    around = F.sequence(
        (F.greatest(F.col("place") - window, F.lit(0)) / size).cast("long"), (F.least(F.col("place") + window, F.lit(last)) / size).cast("long")
    )
    asking = places.join(vectors.where(is_query), "vec_id").select("ordering", F.explode(around).alias("block"), "vec_id", F.lit(True).alias("asks"), "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, points = None, [], []
        for batch in batches:
            keys = batch.column("ordering").to_numpy().astype(np.int64) << 40 | batch.column("block").to_numpy()
            asks, vec_ids, rows = batch.column("asks").to_numpy(zero_copy_only=False), batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1]), [True]]))
            for a, z in zip(cuts[:-1], cuts[1:], strict=True):
                if keys[a] != now:
                    now, ids, points = keys[a], [], []
                if asks[a]:
                    ids, points = [np.concatenate(ids)], [np.concatenate(points)]
                    yield _best(rows[a:z], vec_ids[a:z], ids[0], points[0], k)
                else:
                    ids.append(vec_ids[a:z])
                    points.append(rows[a:z])

    # Blocks are dealt out in turn: hashing would give some tasks several and others none.
    blocks = last // size + 1
    parts = min(orderings * blocks, TURNS * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = hosts.unionByName(asking).repartitionById(parts, (F.col("ordering") * blocks + F.col("block")).cast("int"))
    both = both.sortWithinPartitions("ordering", "block", "asks")
    best = _merged(both.mapInArrow(run, FOUND), k, orderings).select("query_id", F.posexplode("best").alias("at", "c"))
    return best.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("c.vec_id").alias("vec_id"), (-F.col("c.far")).alias("score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector in ``folder`` whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
