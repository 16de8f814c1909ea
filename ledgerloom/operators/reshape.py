"""Stacking and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name_checked(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, filling missing columns with NULL.

    A column present in several inputs with different types is an error here instead of
    being coerced silently (text stacked onto numbers is a data problem, not a cast).
    """
    if not frames:
        raise ValueError("nothing to stack")
    types: dict[str, str] = {}
    for df in frames:
        for f in df.schema.fields:
            seen = types.setdefault(f.name, f.dataType.simpleString())
            if seen != f.dataType.simpleString():
                raise TypeError(f"column {f.name} is {seen} in one input and {f.dataType.simpleString()} in another")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def unpivot_with_position(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    labels: Sequence[str] | None = None,
    name: str = "name",
    value: str = "value",
    position: str = "position",
) -> DataFrame:
    """One row per input row and listed column, keeping NULL values, with the 1-based column position.

    Built as ``explode`` over an array of structs, a narrow transformation: no shuffle,
    and every input row yields exactly ``len(columns)`` rows.
    """
    labels = list(labels or columns)
    if len(labels) != len(columns):
        raise ValueError("one label per column")
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias(position), F.lit(lab).alias(name), F.col(f"`{c}`").cast("double").alias(value))
            for i, (c, lab) in enumerate(zip(columns, labels))
        ]
    )
    return df.select(*[F.col(f"`{i}`") for i in ids], F.explode(cells).alias("__cell")).select(
        *ids, F.col(f"__cell.{name}").alias(name), F.col(f"__cell.{position}").alias(position),
        F.col(f"__cell.{value}").alias(value),
    )
