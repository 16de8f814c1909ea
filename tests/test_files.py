"""Files in and out: extracts found by header, dated files, archived originals, tables published without a gap."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import budget, operating_plan, travel
from ledgerloom.sources import workbooks, writers
from ledgerloom.sources.delimited import read_delimited
from ledgerloom.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, data_dir


def fresh() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-files-")


def test_columns_are_found_by_the_header_of_each_file(spark):
    # Made-up extracts: another order of columns in each, one with Windows line ends.
    folder = fresh()
    with open(f"{folder}/first part.csv", "w", newline="") as out:
        out.write('subawardee_name,original_fy,extra\n"Ann, ""A""\r\nLtd",2021,x\n')
    with open(f"{folder}/second.csv", "w", newline="") as out:
        out.write("original_fy,subawardee_name\r\n2022,Bo\r\n,NA\r\n")
    schema = type(SCHEMAS["subaward_current"])([SCHEMAS["subaward_current"][c] for c in ("original_fy", "subawardee_name")])
    got = sorted(map(tuple, read_delimited(spark, folder, schema).collect()), key=str)
    assert got == sorted([(2021, 'Ann, "A"\r\nLtd'), (2022, "Bo"), (None, None)], key=str)
    with open(f"{folder}/third.csv", "w") as out:
        out.write("original_fy\n2022\n")
    with pytest.raises(ValueError, match="subawardee_name"):
        read_delimited(spark, folder, schema)


def test_readers_keep_the_old_table_when_a_write_stops(spark):
    path = fresh() + "/table"
    first = spark.range(5)
    assert writers.publish(first, path) == 1
    broken = spark.range(0, 400, 1, 8).select(F.when(F.col("id") == 399, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        writers.publish(broken, path)
    assert_same_rows(writers.read_published(spark, path).collect(), first.collect())
    reader = writers.read_published(spark, path)
    assert writers.publish(spark.range(7), path) == 2
    assert (reader.count(), writers.read_published(spark, path).count(), writers.read_published(spark, path, 1).count()) == (5, 7, 5)


def test_archived_files_keep_every_byte(spark):
    source, archive = fresh(), fresh() + "/archive"
    content = "Zoë\tA\r\n\x00\n".encode() + bytes(range(256))
    with open(f"{source}/raw export.bin", "wb") as out:
        out.write(content)
    for day in ("2023-01-31", "2023-02-28", "2023-01-31"):
        row = writers.archive_files(spark, source, archive, "export", day).collect()
        assert [tuple(r) for r in row] == [(f"export {day}", dt.date.fromisoformat(day), len(content), hashlib.sha256(content).hexdigest())]
    kept = spark.read.parquet(archive).collect()
    assert len(kept) == 2 and all(bytes(r.content) == content for r in kept)


def test_sheets_may_order_their_columns_differently(spark):
    # Made-up tracker sheets: banner, header on row 3, notes right of column W.
    names = SCHEMAS["hp_status"].names
    row = dict(zip(names, ["Kenya", " ESF\r\n", "9007199254740993", "NA", "HL.1", "1.5", "Local", "", None], strict=True))
    rows = []
    for sheet, order in (("a", names), ("b", ["other", *names[::-1]])):
        wide = lambda cells: cells + [None] * (23 - len(cells))
        body = [row.get(n, "?") for n in order]
        unfunded = [None if n == "fy2022_op_current" else row.get(n, "?") for n in order]
        rows += [("f", sheet, 1, ["Banner"]), ("f", sheet, 3, [*wide(list(order)), "ESF"]), ("f", sheet, 4, [*wide(body), "note"]), ("f", sheet, 9, unfunded)]
    grid = spark.createDataFrame(rows, workbooks.GRID_SCHEMA)
    got = operating_plan.hp_status_clean(operating_plan.imported_hp_status(grid)).collect()
    assert [tuple(r) for r in got] == [("Kenya", "ESF", 9007199254740993, "NA", "HL.1", "Local", None, None)] * 2


def test_trips_are_dated_by_the_file_they_came_from(spark):
    folder = fresh()
    trips = spark.createDataFrame([("Kenya", "Peru", "work"), ("Kenya", "Kenya", "work"), ("Kenya", "Peru", "talk")], ", ".join(f"{c} string" for c in travel.TRIP_COLUMNS))
    for name in ("travel 2022-12-31", "travel 2023-02-30"):  # the second date does not exist
        trips.toPandas().to_parquet(f"{folder}/{name}.parquet")
    got = travel.travel_folder_report(travel.read_extracts(spark, folder), "talk").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, "Kenya", "Peru", 1), (dt.date(2022, 12, 31), "Kenya", "Peru", 1)], key=str)


def test_a_replaced_table_is_checked_again(spark):
    folder = fresh()
    units = spark.createDataFrame([("A", "B", "C")], SCHEMAS["operating_units"])
    units.write.parquet(f"{folder}/operating_units.parquet")
    assert read_table(spark, folder, "operating_units").count() == 1
    units.drop("ou_type").write.mode("overwrite").parquet(f"{folder}/operating_units.parquet")
    with pytest.raises(ValueError, match="ou_type"):
        read_table(spark, folder, "operating_units")


def test_budget_tables_ignore_undeclared_and_reordered_columns(spark):
    tables = [spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in ("budget_lines", "operating_units", "partner_types")]
    lines = tables[0].select(*reversed(tables[0].columns), F.lit("x").alias("remark"))
    for report in (budget.budget_matrix, budget.mechanism_rollup):
        want, got = report(*tables), report(lines, *tables[1:])
        assert_same_rows(got.collect(), [tuple(r) for r in want.collect()], want.columns)
        assert got.columns == want.columns
