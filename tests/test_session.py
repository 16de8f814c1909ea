"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from ledgerloom.session import SHUFFLE_CLEANUP_CONF, local_path, materialize


def _shuffle_files(spark) -> set[str]:
    """Names of the shuffle data files in the session's local folders."""
    root = spark.sparkContext.getConf().get("spark.local.dir", None) or tempfile.gettempdir()
    return set(glob.glob(f"{local_path(root)}/blockmgr-*/*/shuffle_*.data"))


def test_materialize_removes_its_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = materialize(counts, "counts")
    left = _shuffle_files(spark) - before
    assert table.count() == 7 and not left
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    counts.collect()  # shows that shuffle files are looked for in the right place
    assert _shuffle_files(spark) - before
