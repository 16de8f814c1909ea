"""Column selection by name ranges, patterns and anchors.

Spreadsheet extracts are wide and their column order carries meaning ("every column
from Initiative to Total Planned Funding"). These helpers resolve such selections
against ``df.columns`` when the plan is built and then issue a plain ``select``, so
Catalyst still prunes unread columns at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def _require(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}")
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError("column names differ only by case; Spark would resolve them ambiguously")


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names from ``first`` to ``last`` inclusive, in table order."""
    _require(df, [first, last])
    i, j = df.columns.index(first), df.columns.index(last)
    if i > j:
        raise ValueError(f"{first} comes after {last}")
    return df.columns[i : j + 1]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    _require(df, names)
    return df.select([_q(n) for n in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop named columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    _require(df, names)
    keep = [c for c in df.columns if c not in set(names)]
    return df.select([_q(c) for c in keep])


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    return df.select([_q(c) for c in column_range(df, first, last)])


def drop_range(df: DataFrame, first: str, last: str) -> DataFrame:
    return drop_columns(df, column_range(df, first, last))


def drop_matching(df: DataFrame, text: str) -> DataFrame:
    """Drop columns whose name contains ``text``, ignoring case."""
    keep = [c for c in df.columns if text.lower() not in c.lower()]
    return df.select([_q(c) for c in keep])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename ``{old: new}`` in place; an unknown old name is an error."""
    _require(df, list(mapping))
    return df.withColumnsRenamed(mapping)


def relocate(df: DataFrame, names: Sequence[str], before: str | None = None, after: str | None = None) -> DataFrame:
    """Move ``names`` to the front, or just before/after an anchor column."""
    _require(df, list(names) + [a for a in (before, after) if a])
    rest = [c for c in df.columns if c not in set(names)]
    if before is None and after is None:
        order = list(names) + rest
    else:
        anchor = before or after
        if anchor in names:
            raise ValueError("anchor is among the moved columns")
        i = rest.index(anchor) + (0 if before else 1)
        order = rest[:i] + list(names) + rest[i:]
    return df.select([_q(c) for c in order])


def sort_rows(df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Ascending sort on ``keys`` with NULLs last, in byte order of text.

    Spark keeps no input order, so a stable sort needs explicit ``tie_breakers`` (for
    example a row number column); they are sorted the same way after the keys.
    """
    _require(df, list(keys) + list(tie_breakers))
    return df.orderBy(*[_q(k).asc_nulls_last() for k in list(keys) + list(tie_breakers)])
