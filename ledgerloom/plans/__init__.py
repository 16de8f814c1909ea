"""The reports, one module per subject area, each a function from DataFrames to a DataFrame.

``sql/`` holds an independent statement of many reports in plain SQL (DuckDB dialect)
over the input tables. The tests run both and compare the results; a statement may
embed another report as ``{{name}}``, which ``reference_sql`` expands into a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL statement of a report with every ``{{other}}`` expanded into a subquery."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)
