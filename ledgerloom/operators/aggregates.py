"""Aggregates with spreadsheet semantics, all expressed as Spark aggregate expressions.

Each of these runs as a partial (map-side) aggregate followed by a final aggregate,
so a key holding a large share of the rows is reduced on every partition before the
shuffle rather than collected into one task.

Order-sensitive results (first row per key, lists in first-seen order) take explicit
order columns: Spark does not keep input order, so callers say what "first" means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import ColumnOrName, col


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL when any input is NULL (not just when all are)."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_max(c: ColumnOrName) -> Column:
    """Maximum that is NULL when any input is NULL."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.max(c))


def count_distinct_with_null(*cols: ColumnOrName) -> Column:
    """Exact distinct count in which NULL counts as one value."""
    return F.count_distinct(F.struct(*[col(c) for c in cols]))


def multi_value_flag(c: ColumnOrName) -> Column:
    """TRUE when a group holds more than one distinct value (NULL is a value)."""
    return count_distinct_with_null(c) > 1


def sole_value(c: ColumnOrName) -> Column:
    """The group's value when it has exactly one distinct value (which may be NULL), else NULL."""
    return F.when(count_distinct_with_null(c) == 1, F.max(col(c)))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum ignoring NULLs, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def first_by_order(order: Sequence[ColumnOrName], values: Sequence[str]) -> Column:
    """Struct of ``values`` taken from the row with the smallest ``order`` in the group.

    Implemented as ``min(struct(order..., values...))``: a mergeable aggregate, so the
    first row of a heavy key is found with partial aggregation, not a window sort.
    Ties on ``order`` are broken by the values themselves, which keeps it deterministic.
    """
    fields = [col(o).alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(f"`{v}`").alias(v) for v in values]
    return F.min(F.struct(*fields))


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the whole first row (by ``order``) of each key; NULL keys form one group."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(first_by_order(order, values).alias("__first"))
    return picked.select(*keys, *[F.col(f"__first.`{v}`").alias(v) for v in values]).select(*df.columns)


def ordered_distinct_list(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    order: Sequence[ColumnOrName],
    sep: str = "; ",
    null_text: str | None = "NA",
    tie_nulls_last: bool = True,
    alias: str = "values",
) -> DataFrame:
    """Per key, the distinct values joined in order of first appearance.

    The first appearance of each (key, value) is found by a mergeable ``min``; only the
    distinct values of one key are gathered into a list, so the list length is bounded
    by the number of distinct values per key (area labels, offices), not by row counts.
    Ties in ``order`` go by value, NULL last. NULL is printed as ``null_text`` or left
    out when ``null_text`` is None.
    """
    value = col(value)
    firsts = df.groupBy(*keys, value.alias("__v")).agg(F.min(F.struct(*[col(o) for o in order])).alias("__ord"))
    if null_text is None:
        firsts = firsts.where(F.col("__v").isNotNull())
    entry = F.struct(
        F.col("__ord").alias("o"),
        (F.col("__v").isNull() if tie_nulls_last else F.col("__v").isNotNull()).alias("n"),
        F.col("__v").alias("v"),
    )
    grouped = firsts.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("__items"))
    texts = F.transform(F.col("__items"), lambda e: F.coalesce(e["v"].cast("string"), F.lit(null_text or "")))
    return grouped.select(*keys, F.array_join(texts, sep).alias(alias))


def sorted_distinct_text(c: ColumnOrName, sep: str = "; ") -> Column:
    """Distinct non-NULL values sorted by code point and joined; '' when there are none."""
    return F.array_join(F.sort_array(F.collect_set(col(c))), sep)
