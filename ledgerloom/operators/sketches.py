"""Approximate summaries for very large subaward files, plus reproducible sampling.

- ``heavy_hitters``: the most frequent values in one pass, with Spark's ``approx_top_k``
  sketch. Only the sketches are shuffled, never the distinct values of the whole file.
- ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``) with a chosen error.
- ``approx_quantiles``: Spark's ``percentile_approx``, whose rank error is at most
  ``n / accuracy``.
- ``bernoulli_sample``: keeps each row independently with probability ``p``, decided by
  a hash of the row's values, its copy number and a seed, so the same inputs and seed
  give the same rows however the data is partitioned or re-executed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, tracked: int = 10_000) -> DataFrame:
    """Top ``k`` values of a text column by estimated count: (rank, value, est_count).

    NULLs are ignored. The sketch follows up to ``tracked`` values at a time; an estimate is off
    by at most about ``3 * N / tracked``, where ``N`` is the number of non-NULL rows.
    """
    rows = df.select(F.col(column).cast("string").alias("value")).where("value IS NOT NULL")
    found = rows.agg(F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("value"))))
    places = found.select(F.posexplode(ordered).alias("at", "t"))
    return places.select((F.col("at") + 1).cast("int").alias("rank"), F.col("t.value").alias("value"), (-F.col("t.less")).alias("est_count"))


def approx_distinct(c: str | Column, relative_error: float = 0.01) -> Column:
    return F.approx_count_distinct(c, rsd=relative_error)


def approx_quantiles(c: str | Column, quantiles: Sequence[float], accuracy: int = 10000) -> Column:
    return F.percentile_approx(c, list(quantiles), accuracy)


def _unit_hash(cols: Sequence[Column], seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of the columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, chunk: int = 100_000) -> DataFrame:
    """Keep each row independently with probability ``fraction``; repeated rows are separate trials.

    Identical rows are counted once (a partial aggregate), and copy ``i`` of a row is kept
    when the hash of (row, i, seed) falls below ``fraction``. The result does not depend
    on partitioning, task retries or row order. Copy numbers of a row repeated more than
    ``chunk`` times are generated in chunks spread over tasks, so a heavily repeated row
    is not expanded by a single task.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    small = counted.where(F.col("__copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("__copy")
    )
    pieces = counted.where(F.col("__copies") > chunk).select(
        *cols, "__copies",
        F.explode(F.sequence(F.lit(0), ((F.col("__copies") - 1) / chunk).cast("long"))).alias("__chunk"),
    )
    pieces = pieces.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("__chunk")))
    first = F.col("__chunk") * chunk + 1
    last = F.least(F.col("__copies"), (F.col("__chunk") + 1) * chunk)
    large = pieces.select(*cols, F.explode(F.sequence(first, last)).alias("__copy"))
    copies = small.unionByName(large)
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols] + [F.col("__copy").cast("long")]
    return copies.where(_unit_hash(keys, seed) < fraction).select(*cols)
