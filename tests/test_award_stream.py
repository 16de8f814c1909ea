"""The incremental award master: equal to the batch report, and rewriting only what a batch touches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans.awards import award_master
from ledgerloom.streaming import awards
from tests.conftest import assert_same_rows, data_dir


def files(root: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_a_batch_rewrites_only_the_buckets_of_its_awards(spark):
    folder, root = data_dir("odd"), tempfile.mkdtemp(prefix="ledgerloom-upsert-")
    lines, areas = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("obligations", "spsd_areas"))
    state, table = f"{root}/state", f"{root}/table"
    assert awards.current_award_master(spark, table) is None
    one = lines.where("document_number IS NOT NULL").agg(F.min("document_number")).first()[0]
    late = (F.col("document_number") == one) & (F.col("row_no") % 2 == 0)
    awards.merge_batch(lines.where(~F.coalesce(late, F.lit(False))), 0, state, table, areas)
    before, index = files(root), awards.latest_index(spark, table)
    for _ in range(2):  # the second time stands for a replay after a stop
        awards.merge_batch(lines.where(late), 1, state, table, areas)
    now = awards.latest_index(spark, table)
    assert len(index.versions) > 5 and sum(v == 1 for v in now.versions.values()) == 1
    assert before.items() <= files(root).items()
    got = awards.current_award_master(spark, table)
    assert_same_rows(got.collect(), award_master(lines, areas).collect(), got.columns)
    awards.merge_batch(lines.limit(0), 2, state, table, areas)
    assert awards.current_award_master(spark, table).count() == got.count()
