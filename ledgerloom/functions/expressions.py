"""Column expressions with the semantics the reconciliation reports need.

All of these are built from Spark's own functions, so they stay inside whole-stage
code generation. Where the reports' semantics differ from Spark's defaults the
function says so: ``if_else_strict`` keeps NULL tests NULL, ``in_list`` and
``contains_text`` are never NULL, ``na_text`` prints NULL as NA.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_rules(rules: Sequence[tuple[Column, ColumnOrName | object]], default: object = None) -> Column:
    """First true rule wins; a NULL condition counts as not true and falls through."""
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def if_else_strict(test: Column, yes: ColumnOrName | object, no: ColumnOrName | object) -> Column:
    """Two-way choice where a NULL test gives NULL instead of the else branch."""
    yes_col = yes if isinstance(yes, Column) else F.lit(yes)
    no_col = no if isinstance(no, Column) else F.lit(no)
    return F.when(test, yes_col).when(~test, no_col)


def is_true(c: Column) -> Column:
    """TRUE only when the value is true; NULL becomes FALSE."""
    return F.coalesce(c, F.lit(False))


def in_list(c: ColumnOrName, values: Iterable[object]) -> Column:
    """List membership that is never NULL: a NULL value is simply not in the list."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def contains_text(c: ColumnOrName, needle: str) -> Column:
    """Case-sensitive substring test; NULL text is treated as not containing it."""
    return F.coalesce(col(c).contains(needle), F.lit(False))


def contains_any(c: ColumnOrName, needles: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [contains_text(c, n) for n in needles])


def regex_detect(c: ColumnOrName, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression search; ``ignore_case`` folds Unicode case."""
    return col(c).rlike(("(?iu)" if ignore_case else "") + pattern)


def equals_text(c: ColumnOrName, value: str) -> Column:
    """Exact equality that is FALSE, not NULL, for a NULL input."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def null_if_in(c: ColumnOrName, values: Iterable[str] = (), pattern: str | None = None) -> Column:
    """Turn placeholder text into NULL, by exact value and/or by an unanchored pattern."""
    c = col(c)
    cond = in_list(c, values)
    if pattern is not None:
        cond = cond | F.coalesce(c.rlike(pattern), F.lit(False))
    return F.when(cond, F.lit(None).cast("string")).otherwise(c)


def na_text(c: ColumnOrName) -> Column:
    """Text with NULL written as 'NA', the way reports print missing values."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def concat_text(*cols: ColumnOrName, sep: str = " ") -> Column:
    """Join values with a separator, printing NULL as 'NA' instead of skipping it."""
    return F.concat_ws(sep, *[na_text(c) for c in cols])


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (space, tab, carriage return, newline)."""
    return F.regexp_replace(col(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def blank_to_null(c: ColumnOrName, na_values: Iterable[str] = ("NA",)) -> Column:
    """Trim a text value; an empty result or an exact NA marker becomes NULL."""
    trimmed = strip_blanks(c)
    return F.when((trimmed == "") | trimmed.isin(list(na_values)), F.lit(None).cast("string")).otherwise(trimmed)


def normalize_name(c: ColumnOrName) -> Column:
    """Case- and spacing-insensitive form of a name: trimmed, inner white space collapsed, lower case."""
    collapsed = F.regexp_replace(col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def suffix(c: ColumnOrName, n: int) -> Column:
    """The last ``n`` characters of a text value."""
    return F.expr(f"right({_sql_name(c)}, {int(n)})") if isinstance(c, str) else F.substring(c, -n, n)


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def positive(c: ColumnOrName) -> Column:
    """TRUE when a number is greater than zero; NULL and NaN are not positive."""
    c = col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))
