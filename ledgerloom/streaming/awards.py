"""Incremental award master: obligation batches merged into a table keyed by award.

The award master depends on every obligation line (first-seen order, entity lists, the
HL extract's as-of date), but all of that only needs the *first source row of each
distinct line*: the row with the smallest (extract rank, row_no) among its copies. That
reduction is a ``min`` and therefore mergeable and idempotent:
``reduce(state ∪ batch)`` gives the same state however batches are split, ordered or
replayed. The master table computed from the reduced state equals the master computed
from all rows.

Awards are dealt into hash buckets. A batch rewrites the lines and master rows of the buckets
that its awards fall into, under ``v=<batch id>``, and leaves all others as they are. Last it
writes an index row that names the current version of every bucket and the extract's report
parameter. Readers follow the newest index row, so they never see half a batch, and a replayed
batch starts from the index before it and writes the same again. Versions that no index in use
names can be removed by whoever runs the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.parsing import parse_mdy_date
from ledgerloom.plans.awards import LINE_COLUMNS, MASTER_COLUMNS, award_rows, extract_rank, keyed_lines
from ledgerloom.session import materialize
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.sources.writers import read_or_empty

SOURCE_FIELDS = ["extract", "row_no", "report_parameter"]
BUCKETS = 16
INDEX = T.StructType([
    T.StructField("v", T.LongType()), T.StructField("versions", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("row_no", T.LongType()), T.StructField("report_parameter", T.StringType()),
])


def first_source_rows(obligations: DataFrame) -> DataFrame:
    """One row per distinct line: the line columns plus its first source row's extract, row_no and parameter."""
    rank = extract_rank()
    first = obligations.groupBy(*LINE_COLUMNS).agg(
        F.min(F.struct(rank.alias("r"), F.col("row_no"), F.col("extract"), F.col("report_parameter"))).alias("__f")
    )
    return first.select(*LINE_COLUMNS, *[F.col(f"__f.{c}").alias(c) for c in SOURCE_FIELDS])


def latest_index(spark: SparkSession, table_root: str, below: int | None = None) -> Row | None:
    """Newest index row (v, versions, row_no, report_parameter), optionally of a batch before ``below``."""
    rows = read_or_empty(spark, f"{table_root}/index", INDEX)
    return (rows if below is None else rows.where(F.col("v") < below)).orderBy(F.desc("v")).first()


def _bucket_paths(root: str, versions: dict[int, int], buckets: Iterable[int]) -> list[str]:
    return [f"{root}/v={versions[b]}/bucket={b}" for b in buckets if b in versions]


def merge_batch(batch: DataFrame, batch_id: int, state_root: str, table_root: str, spsd_areas: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge one obligation batch into the buckets of its awards. A table keeps its number of buckets."""
    spark = batch.sparkSession
    before = latest_index(spark, table_root, below=batch_id)
    versions = dict(before.versions) if before else {}
    rows = materialize(first_source_rows(batch), "obligation-batch")
    bucket = F.pmod(F.xxhash64("document_number"), F.lit(buckets)).cast("int").alias("bucket")
    keyed = keyed_lines(rows)
    touched = [r.bucket for r in keyed.select(bucket).distinct().collect()]
    if touched:
        held = _bucket_paths(state_root, versions, touched)
        merged = first_source_rows(keyed.unionByName(spark.read.parquet(*held))) if held else keyed
        merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{state_root}/v={batch_id}")
        state = spark.read.parquet(f"{state_root}/v={batch_id}").drop("bucket")
        masters = award_rows(state, spsd_areas).select("*", bucket).repartition("bucket")
        masters.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_root}/v={batch_id}")
        versions |= dict.fromkeys(touched, batch_id)
    parameters = rows.where("extract = 'HL'").select("row_no", "report_parameter")
    if before and before.row_no is not None:
        parameters = parameters.unionByName(spark.createDataFrame([(before.row_no, before.report_parameter)], parameters.schema))
    first = parameters.agg(F.min(F.struct("row_no", "report_parameter")).alias("p")).first().p
    index = (batch_id, versions, first and first.row_no, first and first.report_parameter)
    spark.createDataFrame([index], INDEX).drop("v").coalesce(1).write.mode("overwrite").parquet(f"{table_root}/index/v={batch_id}")


def obligation_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["obligations"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def upsert_award_master(
    stream: DataFrame, spsd_areas: DataFrame, state_root: str, table_root: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental award-master job; each micro-batch is merged by ``merge_batch``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, state_root, table_root, spsd_areas)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_award_master(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The master table after the last complete batch, or None before the first."""
    index = latest_index(spark, table_root)
    if index is None or not index.versions:
        return None
    rows = spark.read.parquet(*_bucket_paths(table_root, index.versions, index.versions))
    return rows.withColumn("as_of_date", parse_mdy_date(F.lit(index.report_parameter).cast("string"))).select(*MASTER_COLUMNS)
