"""Window-shaped operators written to survive heavy keys.

A window partitioned by a key sends all of that key's rows to one task. When one key
can hold a third of a table that task cannot finish, so the operators here replace the
window with aggregates plus a join back (``flag_duplicate_keys``), or compute ordered
running totals per range partition plus offsets (``running_totals``).
``exact_quantiles`` builds exact ranks the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import null_safe_join
from ledgerloom.session import materialize


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], flag: str = "dup") -> DataFrame:
    """Mark every row whose key (NULL equal to NULL) occurs more than once, first row included.

    Counts are computed with a partial aggregate and joined back on the key, so a heavy
    key is handled by the skew-aware join rather than a single window task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    joined = null_safe_join(df, counts, list(keys), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__n") > 1, F.lit(False))).drop("__n")


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    amount: str,
    position: str = "position",
    total: str = "cumulative_amount",
    partitions: int | None = None,
) -> DataFrame:
    """1-based position and inclusive running sum of ``amount`` per ``group`` in ``order``.

    ``df`` rows must be distinct on (group, *order); the ordering is ascending with NULLs
    last on each column, and a NULL amount adds 0.

    A window over a whole group would send a heavy group to one task. Instead the rows
    are range-partitioned on (group, *order) — the sampled range bounds split a heavy
    group across tasks by its own sort keys — and checkpointed, which fixes each row's
    range partition. Ranks and sums are taken within each (range partition, group),
    and the counts and sums of a group's earlier range partitions (a table with at most
    one row per group and partition) are added as offsets. Every window therefore holds
    at most one range partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(amount), F.lit(0.0))
    keys = _ordered([group, *order])
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("__part", F.spark_partition_id()), "ranges")
    segments = ranged.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__c"), F.sum(value).alias("__s"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        group, "__part",
        F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__bc"),
        F.coalesce(F.sum("__s").over(before), F.lit(0.0)).alias("__bs"),
    )
    within = Window.partitionBy("__part", group).orderBy(*_ordered(order))
    detail = ranged.select(
        "*",
        F.row_number().over(within).alias("__rn"),
        F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("__rs"),
    )
    out = null_safe_join(detail, offsets, [group, "__part"], "left")
    return out.withColumn(position, (F.col("__rn") + F.col("__bc")).cast("long")).withColumn(
        total, F.col("__rs") + F.col("__bs")
    ).drop("__part", "__rn", "__rs", "__bc", "__bs")


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities: Sequence[float]) -> DataFrame:
    """Per group: n and the exact quantiles with linear interpolation between order statistics.

    Quantile ``p`` of ``n`` sorted values is taken at 0-based position ``p * (n - 1)``.
    NULL and non-finite values are ignored. Ranks come from ``running_totals`` over the
    distinct values and their counts, so a group holding most of the rows is spread over
    range partitions instead of being sorted or collected in one task. Output columns: ``group``,
    ``n`` and ``q0``, ``q1``, ... in the order of ``probabilities``.
    """
    v = F.col(value)
    finite = df.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    counts = finite.groupBy(group, value).agg(F.count(F.lit(1)).cast("double").alias("__w"))
    ranked = running_totals(counts, group, [value], "__w", position="__pos", total="__cum")
    ranked = ranked.select(group, value, (F.col("__cum") - F.col("__w")).alias("__start"), F.col("__cum").alias("__end"))
    sizes = counts.groupBy(group).agg(F.sum("__w").cast("long").alias("n"))
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("q"), F.lit(side).alias("side"),
                     (F.floor if side == 0 else F.ceil)(F.lit(float(p)) * (F.col("n") - 1)).alias("t"))
            for i, p in enumerate(probabilities) for side in (0, 1)
        ]
    )
    targets = sizes.select(group, "n", F.explode(wanted).alias("__t")).select(group, "n", "__t.*")
    hits = null_safe_join(ranked, targets, [group], "inner").where(
        (F.col("t") >= F.col("__start")) & (F.col("t") < F.col("__end"))
    )
    per_q = hits.groupBy(group, "n", "q").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("hi"),
    )
    frac = F.lit(0.0)
    for i, p in enumerate(probabilities):
        frac = F.when(F.col("q") == i, F.lit(float(p)) * (F.col("n") - 1) - F.floor(F.lit(float(p)) * (F.col("n") - 1))).otherwise(frac)
    per_q = per_q.withColumn("qv", F.col("lo") + frac * (F.col("hi") - F.col("lo")))
    wide = per_q.groupBy(group, "n").pivot("q", list(range(len(probabilities)))).agg(F.first("qv"))
    return wide.select(group, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probabilities))])
