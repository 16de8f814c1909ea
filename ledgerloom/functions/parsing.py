"""Lenient parsers for values typed by hand into spreadsheets.

- ``parse_int_lenient``: text such as ``12345.0`` or ``1e3`` read as a decimal number
  and truncated toward zero; junk and out-of-range values give NULL.
- ``int_parse_problem``: why such text was rejected, for quarantine tables.
- ``parse_mdy_date``: month/day/year with a 12-hour (AM/PM) or 24-hour clock.
- ``date_from_name_suffix``: an ISO date written at the end of a file name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import ColumnOrName, col

INT_MIN = -2147483647
INT_MAX = 2147483647

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Hex, 'Infinity', 'NaN' and type suffixes are not numbers.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(c: ColumnOrName) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def _as_decimal(text: Column) -> Column:
    """The number without its fraction; NULL for what is no number or far out of range."""
    # Casting rounds what does not fit behind the point, so a plain fraction is cut from the text.
    whole = F.regexp_replace(text, r"[.][0-9]*$", "")
    plain = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole).try_cast("decimal(38,0)")
    return F.when(text.rlike("[eE]"), text.try_cast("decimal(38,27)")).otherwise(plain)


def parse_int_lenient(c: ColumnOrName) -> Column:
    """Read text as a decimal number, truncate toward zero, keep it only inside the int range."""
    text = _trimmed(c)
    value = _as_decimal(text)
    ok = text.rlike(DECIMAL_TEXT) & (value > F.lit(INT_MIN - 1)) & (value < F.lit(INT_MAX + 1))
    return F.when(F.coalesce(ok, F.lit(False)), value.cast("int"))


def int_parse_problem(c: ColumnOrName) -> Column:
    """'not a number', 'out of range', or NULL when the text parses (or is NULL)."""
    text = _trimmed(c)
    value = _as_decimal(text)
    is_number = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    in_range = F.coalesce((value > F.lit(INT_MIN - 1)) & (value < F.lit(INT_MAX + 1)), F.lit(False))
    return (
        F.when(col(c).isNull(), F.lit(None).cast("string"))
        .when(~is_number, F.lit("not a number"))
        .when(~in_range, F.lit("out of range"))
    )


# Month/day/four-digit-year timestamps as reports print them. Spark's parser accepts one
# or two digits for M, d, h and H and is case-insensitive for AM/PM.
MDY_TIME_FORMATS = ("M/d/yyyy h:mm:ss a", "M/d/yyyy H:mm:ss", "M/d/yyyy h:mm a", "M/d/yyyy H:mm")


def parse_mdy_date(c: ColumnOrName) -> Column:
    """Calendar date of a month/day/year timestamp (12-hour with AM/PM, or 24-hour); NULL otherwise."""
    text = _trimmed(c)
    attempts = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in MDY_TIME_FORMATS]
    return F.to_date(F.coalesce(*attempts))


def date_from_name_suffix(name: ColumnOrName, strip_extension: bool = True) -> Column:
    """ISO date (yyyy-MM-dd) written in the last ten characters of a file stem; NULL if invalid."""
    stem = col(name)
    if strip_extension:
        stem = F.regexp_replace(stem, r"\.[A-Za-z0-9]+$", "")
    tail = F.substring(stem, -10, 10)
    return F.when(tail.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(tail, "yyyy-MM-dd"))
