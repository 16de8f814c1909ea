"""Regular-expression search where the pattern comes from the data.

Analysts type codes such as ``TB; PMI`` or ``OHA|PRH`` that are used as patterns. A
malformed one (``MCH(N``) must not fail the whole job, so the search runs in an
Arrow-batched pandas UDF that compiles each distinct pattern once per batch and gives
NULL for a pattern that does not compile. It is used on report-sized tables (one row per
award), never on the raw extracts.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import ColumnOrName, col


def _search_batch(text: pd.Series, pattern: pd.Series) -> pd.Series:
    compiled: dict[str, re.Pattern | None] = {}
    out = []
    for t, p in zip(text, pattern):
        if t is None or p is None or (isinstance(t, float) and pd.isna(t)) or (isinstance(p, float) and pd.isna(p)):
            out.append(None)
            continue
        if p not in compiled:
            try:
                compiled[p] = re.compile(p)
            except re.error:
                compiled[p] = None
        rx = compiled[p]
        out.append(None if rx is None else rx.search(t) is not None)
    return pd.Series(out, dtype="object")


_search_udf = F.pandas_udf(_search_batch, T.BooleanType())


def regex_search_column(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """TRUE when ``pattern`` (a column) is found in ``text``; NULL for NULL inputs or an invalid pattern."""
    return _search_udf(col(text), col(pattern))
