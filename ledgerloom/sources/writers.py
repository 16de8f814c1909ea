"""Sinks: published tables, dated snapshots, append logs and the raw landing area.

All sinks write parquet folders through Spark's committers, so a job that stops before
its commit leaves no visible output. Every folder is a table path passed in by the
caller; nothing here deletes files.

- ``overwrite_table``: replace one named output, leave its siblings alone.
- ``write_dated_snapshot``: one partition per run date with a fixed schema; a rerun for
  the same date replaces only that partition (dynamic partition overwrite).
- ``append_rows``: add rows to a running log (not idempotent by design).
- ``append_absent``: add only rows whose key the log does not already hold, so a rerun
  or a restart after a stop never adds a key twice.
- ``land_raw``: copy an input unchanged under ``(dataset, run_date)``.
- ``publish``: replace a whole table without a gap for its readers (``read_published``).
- ``archive_files``: keep original files byte for byte, with checksums.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.joins import anti_join


def overwrite_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast to a fixed schema; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_dated_snapshot(df: DataFrame, root: str, run_date: str, schema: T.StructType | None = None) -> str:
    """Write rows as the ``run_date`` partition of ``root``; other dates are left alone."""
    rows = conform(df, schema) if schema is not None else df
    # Written to its own folder, so that an empty result replaces the date's rows too.
    return overwrite_table(rows, f"{root}/run_date={run_date}")


def append_rows(df: DataFrame, path: str, schema: T.StructType | None = None) -> str:
    rows = conform(df, schema) if schema is not None else df
    rows.write.mode("append").parquet(path)
    return path


def append_absent(df: DataFrame, path: str, keys: Sequence[str], schema: T.StructType | None = None) -> int:
    """Append rows whose key (NULL equal to NULL) the log lacks; returns how many were appended.

    The log's file list is fixed when the anti-join is planned, so the append never
    reads the files it is creating. Rows are expected to be unique on ``keys``.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    rows = conform(df, schema)
    current = read_or_empty(spark, path, schema)
    before = current.count()
    fresh = anti_join(rows, current.select(*keys).distinct(), list(keys))
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).count() - before


def land_raw(df: DataFrame, root: str, dataset: str, run_date: str) -> str:
    """Copy every row unchanged under ``root/dataset=<name>/run_date=<date>``, replacing that landing only.

    Each data set is its own table (``root/dataset=<name>``) partitioned by run date, so
    data sets with different schemas never share a parquet schema.
    """
    return overwrite_table(df, f"{root}/dataset={dataset}/run_date={run_date}")


VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def publish(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` by the rows of ``df``; returns the number of the new version.

    The rows go to a folder of their own. Only when all of them are written does one more row in
    the table's list of versions name this folder. Until then, and for good if the write stops,
    readers get the version before. A table has one writer at a time. Old versions stay for
    readers that still use them; whoever runs the table removes them in the end.
    """
    spark = df.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    last = read_or_empty(spark, f"{path}/versions", VERSIONS).agg(F.max("version")).first()[0]
    version = (last or 0) + 1
    spark.createDataFrame([(version, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return version


def read_published(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest complete version of a published table, or the given one."""
    versions = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    if version is not None:
        versions = versions.where(F.col("version") == version)
    found = versions.orderBy(F.desc("version")).first()
    if found is None:
        raise ValueError(f"{path} has no version {version}")
    return spark.read.parquet(f"{path}/{found['folder']}")


def archive_files(spark: SparkSession, source: str, root: str, name: str, run_date: str) -> DataFrame:
    """Archive the file (or files) at ``source`` byte for byte under the name and the run's date.

    Returns (file_name, run_date, n_bytes, sha256), taken from the archived copy. Several files
    are numbered in the order of their paths. A rerun for the date replaces its files only. A
    file must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    number = files.select("path").orderBy("path").collect()
    dated = f"{name} {run_date}"
    names = [(row["path"], dated if len(number) == 1 else f"{dated} ({i})") for i, row in enumerate(number, 1)]
    named = files.join(spark.createDataFrame(names, "path string, file_name string"), "path").select("file_name", "content")
    place = overwrite_table(named, f"{root}/run_date={run_date}")
    kept = spark.read.schema("file_name string, content binary").parquet(place)
    return kept.select(
        "file_name", F.lit(run_date).cast("date").alias("run_date"), F.length("content").cast("long").alias("n_bytes"), F.sha2("content", 256).alias("sha256")
    )
