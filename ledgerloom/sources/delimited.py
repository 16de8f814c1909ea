"""Delimited extracts (CSV with a header row), read the way analysts' tools read them.

Every column is first read as text, so nothing is guessed per file: fields are trimmed
of surrounding white space, an empty field or the exact text ``NA`` becomes NULL, and
the columns are then cast to the declared schema. Quoted fields may span lines.
Values that do not parse as their declared type become NULL rather than failing the job;
``rejected_values`` lists them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import blank_to_null


def _csv(spark: SparkSession, sep: str):
    """Reader that keeps white space, quotes and line breaks inside fields as they are."""
    return spark.read.options(
        multiLine=True, escape='"', sep=sep, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def files_by_header(spark: SparkSession, path: str, sep: str = ",") -> dict[tuple[str, ...], list[str]]:
    """The files under ``path``, grouped by their header rows.

    Only the first record of each file is read, one file after another: extracts come as a
    few large files, not as many small ones.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        first = _csv(spark, sep).csv(file).first()
        if first is not None:
            groups.setdefault(tuple((name or "").strip("\ufeff \t\r\n") for name in first), []).append(file)
    return groups


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read CSV files with a header into ``schema``.

    Columns are found by the header of each file, so files may order them differently and
    hold others besides. A file that lacks a column, or names it twice, is an error.
    """
    parts = []
    for header, files in files_by_header(spark, path, sep).items():
        wrong = [f.name for f in schema.fields if header.count(f.name) != 1]
        if wrong:
            raise ValueError(f"{files[0]}: column(s) {wrong} must stand in the header once, which is {list(header)}")
        by_place = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        raw = _csv(spark, sep).option("header", True).schema(by_place).csv(files)
        cells = [blank_to_null(F.col(f"c{header.index(f.name)}")).alias(f.name) for f in schema.fields]
        parts.append(raw.select(cells))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, parts).select(*[_cast(f).alias(f.name) for f in schema.fields])


def _cast(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BooleanType):
        lowered = F.lower(c)
        return F.when(lowered.isin("true", "t", "yes", "1"), True).when(lowered.isin("false", "f", "no", "0"), False)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        return c.try_cast("decimal(38,10)").try_cast(field.dataType)
    return c.try_cast(field.dataType)


def rejected_values(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """(column, value) pairs present in the file that did not parse as their declared type."""
    text = read_delimited(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]), sep)
    typed_cols = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    parts = [
        text.select(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("value"))
        .where(F.col("value").isNotNull() & _cast(T.StructField("value", f.dataType)).isNull())
        for f in typed_cols
    ]
    if not parts:
        return spark.createDataFrame([], "column string, value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
