"""Streaming versions of the subaward jobs (Structured Streaming).

Subaward rows arrive as files in a folder, in any order and any split into batches.
Each job is a streaming DataFrame plan plus a sink with a checkpoint, so a restart
resumes from the last committed batch:

- ``novelty_stream``: rows of multi-office GH awards that the history lacks, a
  stream-static NULL-matching anti-join against the (fixed) history; appended to a
  parquet file sink, whose commit log makes each batch's output appear exactly once.
- ``dedup_stream``: streaming ``dropDuplicates`` over all columns. No watermark is used
  because a repeat may arrive at any time, so the state holds one key per distinct row;
  it is hash-partitioned across the state store (RocksDB when configured) and kept in
  the checkpoint.
- ``monthly_stream``: the same deduplication followed by a streaming aggregation per
  (action month, organization). The complete result is small (months x organizations)
  and each batch overwrites the published table, so late rows for old months simply
  update their month and a replayed batch writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.aggregates import sum_or_zero
from ledgerloom.operators.joins import anti_join
from ledgerloom.plans.subawards import GH_MARK, NEW_SUBAWARD_COLUMNS, SEEN_KEYS
from ledgerloom.sources.tables import SCHEMAS


def subaward_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Subaward rows arriving as parquet files under ``source_dir``, read with the fixed schema."""
    reader = spark.readStream.schema(SCHEMAS["subaward_current"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def novelty_stream(rows: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Arriving subawards of multi-office GH awards that the history has not seen (repeats kept)."""
    gh = F.col("managing_organization").contains(GH_MARK)
    candidates = rows.where(gh & (F.col("multiple_gh_offices") == F.lit(True)))
    seen = subaward_history.select(*SEEN_KEYS).distinct()
    return anti_join(candidates, seen, SEEN_KEYS).select(*NEW_SUBAWARD_COLUMNS)


def dedup_stream(rows: DataFrame) -> DataFrame:
    """One copy of every distinct arriving row, whenever its repeats arrive."""
    return rows.dropDuplicates()


def monthly_stream(rows: DataFrame) -> DataFrame:
    """Running dollars and counts per action month and organization over distinct rows."""
    dated = rows.dropDuplicates().where(F.col("subaward_action_date").isNotNull())
    return dated.groupBy(F.trunc("subaward_action_date", "month").alias("month"), "managing_organization").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("subaward_amount").alias("total_amount")
    )


def append_to_files(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a parquet table with exactly-once file commits."""
    writer = stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start()


def overwrite_each_batch(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the complete result of an aggregating stream, replacing the table every batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
