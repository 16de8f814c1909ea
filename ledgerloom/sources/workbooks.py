"""Folders of spreadsheet exports (.xlsx) as a grid table, then as typed tables.

Spark has no spreadsheet source, so ingestion has two layers:

1. ``read_grid``: a ``binaryFile`` scan of the folder and a ``mapInPandas`` step that
   decodes each workbook on an executor (zip container, shared strings, sparse cells)
   into rows ``(path, sheet, row_no, cells)`` with ``cells`` an array of text in column
   order. Work is spread across files; one workbook is decoded by one task, streaming
   its sheet XML so memory stays bounded by one output chunk.
2. Plain DataFrame operations on the grid: skip banner rows, take a cell range, name
   columns by position or by the header row, read one parameter cell per workbook and
   cast to a schema. These are ordinary filters and projections that Catalyst plans.

Cells keep the text Excel stored: numbers as their decimal text, booleans as 0/1 and
dates as serial day numbers (``excel_serial_date`` converts them).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import strip_blanks

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

GRID_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based index of a column label (A -> 0, Z -> 25, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_cell_ref(ref: str) -> tuple[int, int]:
    """(1-based row, 0-based column) of an A1 reference."""
    m = _CELL_REF.match(ref.strip().upper())
    if not m:
        raise ValueError(f"not a cell reference: {ref}")
    return int(m.group(2)), column_index(m.group(1))


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(f"{_MAIN}si")]


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")].lstrip("/")
        out.append((sheet.get("name"), target if target.startswith("xl/") else "xl/" + target))
    return out


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    return v.text


def decode_workbook(path: str, content: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple]:
    """Yield (path, sheet, row_no, cells) for every non-empty row of the workbook's sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        for name, target in _sheet_targets(zf):
            if sheets is not None and name not in sheets:
                continue
            with zf.open(target) as fh:
                for _, row in ET.iterparse(fh, events=("end",)):
                    if row.tag != f"{_MAIN}row":
                        continue
                    values: dict[int, str | None] = {}
                    for i, c in enumerate(row.iter(f"{_MAIN}c")):
                        ref = c.get("r")
                        col = parse_cell_ref(ref)[1] if ref else i
                        values[col] = _cell_value(c, strings)
                    row_no = int(row.get("r"))
                    row.clear()
                    if values:
                        width = max(values) + 1
                        yield path, name, row_no, [values.get(j) for j in range(width)]


def _decoder(sheets: Sequence[str] | None, chunk: int = 5000):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for row in decode_workbook(path, bytes(content), sheets):
                    rows.append(row)
                    if len(rows) >= chunk:
                        yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])

    return decode


def read_grid(spark: SparkSession, folder: str, pattern: str = "*.xlsx", sheets: Sequence[str] | None = None) -> DataFrame:
    """Every workbook under ``folder`` as rows (path, sheet, row_no, cells)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    # The scan already spreads files over tasks (small files are packed together), so the
    # file bytes are decoded where they are read, without a shuffle.
    return files.select("path", "content").mapInPandas(_decoder(list(sheets) if sheets else None), GRID_SCHEMA)


def skip_banner(grid: DataFrame, rows: int) -> DataFrame:
    """Drop the first ``rows`` rows of every sheet (report banners above the table)."""
    return grid.where(F.col("row_no") > rows)


def cell_range(grid: DataFrame, a1_range: str) -> DataFrame:
    """Rows and columns of an A1 rectangle such as ``A3:W5172``; ``A3:W`` goes down to the last row."""
    first, last = a1_range.split(":")
    r1, c1 = parse_cell_ref(first)
    r2, c2 = parse_cell_ref(last) if last[-1].isdigit() else (None, column_index(last.strip().upper()))
    sliced = F.transform(F.sequence(F.lit(c1), F.lit(c2)), lambda i: F.get(F.col("cells"), i))
    rows = F.col("row_no") >= r1 if r2 is None else F.col("row_no").between(r1, r2)
    return grid.where(rows).withColumn("cells", sliced)


def named_by_position(grid: DataFrame, names: Sequence[str], keep_source: bool = True) -> DataFrame:
    """Name cells by position: the first row read is data, not a header."""
    cols = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)]
    source = [F.col("path"), F.col("sheet"), F.col("row_no")] if keep_source else []
    return grid.select(*source, *cols)


def named_by_header(grid: DataFrame, expected: Sequence[str] | None = None, keep_source: bool = True) -> DataFrame:
    """Use the first row of each sheet as the header and the rows below it as data.

    The header rows (one per sheet) are read to resolve column positions when the plan
    is built; every sheet must carry the same header (or ``expected``, when given).
    """
    first = grid.groupBy("path", "sheet").agg(F.min("row_no").alias("__h"))
    headers = grid.join(first, ["path", "sheet"]).where(F.col("row_no") == F.col("__h"))
    seen = {tuple(r.cells) for r in headers.select("cells").distinct().limit(64).collect()}
    if len(seen) != 1:
        raise ValueError(f"sheets disagree on their header: {sorted(seen)[:3]}")
    header = [h for h in next(iter(seen))]
    if expected is not None and [h for h in header[: len(expected)]] != list(expected):
        raise ValueError(f"header {header} does not start with {list(expected)}")
    names = list(expected) if expected is not None else [h or f"column_{i + 1}" for i, h in enumerate(header)]
    body = grid.join(first, ["path", "sheet"]).where(F.col("row_no") > F.col("__h")).drop("__h")
    return named_by_position(body, names, keep_source)


def named_by_own_header(grid: DataFrame, names: Sequence[str], header_row: int) -> DataFrame:
    """(path, sheet, row_no, then ``names``) of the rows below the header, found by each sheet's own header.

    Sheets may order their columns differently. The headers, one row per sheet, are joined to the
    rows as a table, so the plan is the same for one sheet and for very many. A name that a sheet
    lacks gives NULLs there; of equal names the first counts.
    """
    spelled = F.transform("cells", lambda c: F.coalesce(strip_blanks(c), F.lit("")))
    places = F.array(*[F.array_position(spelled, F.lit(n)).cast("int") - 1 for n in names])
    headers = grid.where(F.col("row_no") == header_row).select("path", "sheet", places.alias("__places"))
    body = grid.where(F.col("row_no") > header_row).join(headers, ["path", "sheet"], "left")
    cell = lambda i: F.get("cells", F.get("__places", F.lit(i)))
    return body.select("path", "sheet", "row_no", *[cell(i).alias(n) for i, n in enumerate(names)])


def parameter_cell(grid: DataFrame, sheet: str, ref: str, name: str = "value") -> DataFrame:
    """One row per workbook with the text of one cell, e.g. ``Parameters!B7``."""
    row_no, col = parse_cell_ref(ref)
    cell = grid.where((F.col("sheet") == sheet) & (F.col("row_no") == row_no)).select(
        "path", F.get(F.col("cells"), col).alias(name)
    )
    files = grid.select("path").distinct()
    return files.join(cell, "path", "left")


def excel_serial_date(c: str | Column) -> Column:
    """Date of an Excel serial day number (1900 date system)."""
    c = F.col(c) if isinstance(c, str) else c
    days = c.try_cast("double")
    return F.when(days.isNotNull(), F.date_add(F.lit("1899-12-30").cast("date"), F.floor(days).cast("int")))


def cast_to_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Cast text cells to a schema; values that do not parse become NULL (dates from serials)."""
    cols = [F.col(k) for k in keep]
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DateType):
            cols.append(F.coalesce(excel_serial_date(c), c.try_cast("date")).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            cols.append(F.when(c.isin("1", "TRUE", "true"), True).when(c.isin("0", "FALSE", "false"), False).alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            cols.append(c.try_cast("decimal(38,10)").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
