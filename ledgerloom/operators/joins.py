"""Equi-joins in which a NULL key matches a NULL key.

Spreadsheet lookups treat a missing key as a value, so every join here compares keys
with ``<=>``. Spark still plans ``<=>`` as a hash or sort-merge equi-join (the key is
rewritten to ``(coalesce(k, default), isnull(k))``), so these joins shuffle and
broadcast like ordinary ones. Keys appear once in the result and the left columns come
first.

Broadcasting is left to Spark: a side is broadcast only when its measured size (file
statistics when planning, shuffle statistics under adaptive execution) is below
``spark.sql.autoBroadcastJoinThreshold``; anything larger takes the shuffle path. The
only explicit broadcast is ``attach_scalar``, whose right side is a one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeySpec = Sequence[str] | Mapping[str, str]

_R = "__r__"


def _key_pairs(left: DataFrame, right: DataFrame, on: KeySpec | None) -> list[tuple[str, str]]:
    if on is None:
        shared = [c for c in left.columns if c in set(right.columns)]
        if not shared:
            raise ValueError("natural join without shared column names")
        return [(c, c) for c in shared]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(c, c) for c in on]


def _check_columns(df: DataFrame, names: Sequence[str], side: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{side} side has no column(s) {missing}")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: KeySpec | None = None,
    how: str = "left",
    extra: Column | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on keys where NULL equals NULL; ``on`` is a list of shared names or a left-to-right name map.

    Every matching right row gives its own output row. For ``left_anti`` and
    ``left_semi`` only left columns are returned. Non-key columns present on both sides
    get ``suffixes``. ``extra`` is an additional join condition written against the
    right side's columns prefixed with ``__r__`` (see ``right_col``).
    """
    pairs = _key_pairs(left, right, on)
    _check_columns(left, [l for l, _ in pairs], "left")
    _check_columns(right, [r for _, r in pairs], "right")
    right_keys = {r for _, r in pairs}
    left_keys = {l for l, _ in pairs}
    renamed = right.select([F.col(f"`{c}`").alias(_R + c) for c in right.columns])
    cond = reduce(
        lambda a, b: a & b,
        [left[f"`{l}`"].eqNullSafe(renamed[f"`{_R + r}`"]) for l, r in pairs],
    )
    if extra is not None:
        cond = cond & extra
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "leftanti", "anti", "left_semi", "leftsemi", "semi"):
        return joined
    clash = {c for c in right.columns if c not in right_keys and c in left.columns and c not in left_keys}
    out = []
    for c in left.columns:
        name = c + suffixes[0] if c in clash else c
        if how in ("full", "outer", "full_outer", "right", "right_outer") and c in left_keys:
            r = dict(pairs)[c]
            out.append(F.coalesce(left[f"`{c}`"], renamed[f"`{_R + r}`"]).alias(name))
        else:
            out.append(left[f"`{c}`"].alias(name))
    for c in right.columns:
        if c in right_keys:
            continue
        name = c + suffixes[1] if c in clash else c
        out.append(renamed[f"`{_R + c}`"].alias(name))
    return joined.select(out)


def right_col(name: str) -> Column:
    """Reference to a right-side column inside an ``extra`` join condition."""
    return F.col(f"`{_R + name}`")


def left_join(left: DataFrame, right: DataFrame, on: KeySpec | None = None) -> DataFrame:
    """Left join with NULL-matching keys; rows multiply when the right side repeats a key."""
    return null_safe_join(left, right, on, "left")


def anti_join(left: DataFrame, right: DataFrame, on: KeySpec | None = None) -> DataFrame:
    """Left rows with no NULL-matching partner on the right; left duplicates are kept."""
    return null_safe_join(left, right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: KeySpec | None = None) -> DataFrame:
    """Left rows with at least one NULL-matching partner on the right, each once."""
    return null_safe_join(left, right, on, "left_semi")


def gated_left_join(
    left: DataFrame, right: DataFrame, on: KeySpec, gate: Column
) -> DataFrame:
    """Left join that only enriches rows where ``gate`` (a left-side condition) is true."""
    flag = "__gate__"
    gated = left.withColumn(flag, gate)
    out = null_safe_join(gated, right, on, "left", extra=F.coalesce(gated[flag], F.lit(False)))
    return out.drop(flag)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Repeat the single row of a one-row table on every row (the table must be a global aggregate)."""
    return df.crossJoin(F.broadcast(one_row))


def wildcard_semi_join(left: DataFrame, right: DataFrame, on: Sequence[str], loose: Sequence[str]) -> DataFrame:
    """Distinct left rows with a partner that agrees in ``on`` (NULL equals NULL) and does not contradict ``loose``.

    A NULL in a ``loose`` column matches any value, on either side. Each right row is entered
    under its own value and under "any value" for every loose column, and each left row looks up
    the entries that it may match. So this is one equi-join on all columns; a row gives at most
    ``2 ** len(loose)`` entries.
    """
    _check_columns(left, [*on, *loose], "left")
    _check_columns(right, [*on, *loose], "right")
    value = lambda c: F.struct(F.lit(False).alias("any"), F.col(f"`{c}`").alias("value"))
    nothing = lambda df, c: F.struct(F.lit(False).alias("any"), F.lit(None).cast(df.schema[c].dataType).alias("value"))
    whatever = lambda df, c: F.struct(F.lit(True).alias("any"), F.lit(None).cast(df.schema[c].dataType).alias("value"))
    entries = right.select(*on, *loose).distinct()
    asked = left
    for i, c in enumerate(loose):
        entries = entries.withColumn(f"{_R}{i}", F.explode(F.array(value(c), whatever(right, c))))
        asked = asked.withColumn(f"{_R}{i}", F.explode(F.when(F.col(f"`{c}`").isNull(), F.array(whatever(left, c))).otherwise(F.array(value(c), nothing(left, c)))))
    places = [f"{_R}{i}" for i in range(len(loose))]
    return semi_join(asked, entries.select(*on, *places).distinct(), [*on, *places]).select(left.columns).distinct()


def as_of_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], at: str, valid_from: str, values: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Attach to each left row the ``values`` of its key that held at the time ``at``.

    These are from the latest right row whose ``valid_from`` isn't after ``at``. Before the first
    one, or without a time, the earliest counts; without the key, all are NULL. The versions of a
    key travel as one sorted list, so this is a plain equi-join. It suits tables with up to some
    thousands of versions per key; ``right`` should hold one row per key and ``valid_from``.
    """
    names = list(names or values)
    version = F.struct(F.col(valid_from).alias("since"), *[F.col(v).alias(n) for v, n in zip(values, names, strict=True)])
    versions = right.groupBy(*on).agg(F.array_sort(F.collect_list(version)).alias("__versions__"))
    held = F.filter("__versions__", lambda v: v["since"] <= F.col(f"`{at}`"))
    joined = left_join(left, versions, list(on))
    chosen = F.coalesce(F.get(held, F.size(held) - 1), F.get("__versions__", F.lit(0)))
    return joined.withColumn("__version__", chosen).select(*left.columns, *[F.col(f"__version__.{n}").alias(n) for n in names])
