"""Delimited extracts: a CSV written from the subaward table reads back as the cleaned table."""

from __future__ import annotations

import tempfile


from ledgerloom.plans.subawards import subaward_extract_clean
from ledgerloom.sources.delimited import read_delimited, rejected_values
from ledgerloom.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir


def test_csv_round_trip_equals_cleaned_table(spark):
    source = spark.read.parquet(f"{data_dir('odd')}/subaward_current.parquet")
    path = tempfile.mkdtemp(prefix="ledgerloom-csv-") + "/extract"
    (
        source.write.option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "").option("nullValue", "").csv(path)
    )
    got = read_delimited(spark, path, SCHEMAS["subaward_current"])
    want = subaward_extract_clean(source)
    assert_same_rows(got.collect(), want.collect(), got.columns)


def test_unparsable_values_are_listed(spark):
    # Made-up extract with a bad amount and a bad year.
    path = tempfile.mkdtemp(prefix="ledgerloom-csv-") + "/bad.csv"
    with open(path, "w") as fh:
        fh.write('original_fy,subaward_amount,subawardee_name\n2021,"12.5", Ann \n20x1,lots,NA\n,,\n')
    schema = SCHEMAS["subaward_current"]
    sub = type(schema)([f for f in schema.fields if f.name in ("original_fy", "subaward_amount", "subawardee_name")])
    rows = read_delimited(spark, path, sub).collect()
    assert [tuple(r) for r in rows] == [(2021, 12.5, "Ann"), (None, None, None), (None, None, None)]
    bad = sorted(tuple(r) for r in rejected_values(spark, path, sub).collect())
    assert bad == [("original_fy", "20x1"), ("subaward_amount", "lots")]
