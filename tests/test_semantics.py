"""Hand-worked cases for the operator semantics and the rule lists.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import date_from_name_suffix, int_parse_problem, parse_int_lenient, parse_mdy_date
from ledgerloom.operators.aggregates import (
    count_distinct_with_null,
    first_row_per_key,
    ordered_distinct_list,
    sole_value,
    strict_max,
    strict_sum,
)
from ledgerloom.operators.columns import drop_matching, drop_range, relocate, select_range
from ledgerloom.operators.joins import anti_join, gated_left_join, left_join
from ledgerloom.operators.reshape import union_by_name_checked, unpivot_with_position
from ledgerloom.operators.windows import exact_quantiles, flag_duplicate_keys, running_totals
from ledgerloom.plans import awards, operating_plan


def test_null_keys_match_in_left_and_anti_joins(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    assert sorted(left_join(left, right, ["k"]).collect(), key=str) == sorted([("a", 1, 10), (None, 2, 20)], key=str)
    assert anti_join(left, right, ["k"]).count() == 0


def test_lookup_fan_out_gives_one_row_per_match(spark):
    left = spark.createDataFrame([("a", 1)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("a", 11)], "k string, y int")
    assert left_join(left, right, ["k"]).count() == 2


def test_gated_join_only_enriches_flagged_rows(spark):
    left = spark.createDataFrame([("a", True), ("a", False), ("a", None)], "k string, g boolean")
    right = spark.createDataFrame([("a", "v")], "k string, y string")
    rows = sorted(gated_left_join(left, right, ["k"], F.col("g")).collect(), key=str)
    assert [r.y for r in rows if r.g] == ["v"]
    assert all(r.y is None for r in rows if not r.g)


def test_strict_sum_max_and_distinct_counts(spark):
    df = spark.createDataFrame([("g", 1.0, "TB"), ("g", None, None)], "k string, v double, e string")
    row = df.groupBy("k").agg(
        strict_sum("v").alias("s"), strict_max("v").alias("m"), count_distinct_with_null("e").alias("n")
    ).first()
    assert row.s is None and row.m is None and row.n == 2


def test_sole_value(spark):
    df = spark.createDataFrame([(1, "X"), (1, "X"), (2, "X"), (2, "Y"), (3, None)], "a int, o string")
    got = dict(df.groupBy("a").agg(sole_value("o").alias("s")).collect())
    assert got == {1: "X", 2: None, 3: None}


def test_ordered_distinct_list_prints_null_as_na(spark):
    df = spark.createDataFrame([(1, "TB"), (2, None), (3, "HIV"), (4, "TB")], "o int, e string").withColumn("k", F.lit(1))
    got = ordered_distinct_list(df, ["k"], "e", ["o"], alias="v").first().v
    assert got == "TB; NA; HIV"


def test_entity_list_cleanup_matches_published_text(spark):
    rows = [
        ("A", "d", 1, "TB"), ("A", "d", 2, None),
        ("B", "d", 1, None), ("B", "d", 2, "TB"),
        ("C", "d", 1, None),
        ("D", "d", 1, "MENA"), ("D", "d", 2, "TB"),
    ]
    df = spark.createDataFrame(rows, "document_number string, obligation_header_description string, o int, spsd_area_entity string")
    df = df.withColumn("first_seen", F.struct(F.lit(0).alias("extract_rank"), F.col("o").cast("long").alias("row_no")))
    got = {r.document_number: r.spsd_area_entities for r in awards.entity_summary(df).collect()}
    assert got == {"A": "TB", "B": "; TB", "C": "", "D": "ME; TB"}


def test_duplicate_flags_include_first_member(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "k string").withColumn("i", F.monotonically_increasing_id())
    got = [r.dup for r in flag_duplicate_keys(df, ["k"]).orderBy("i").collect()]
    assert got == [True, False, True, True, True]


def test_sort_is_byte_order_with_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",)], "k string")
    assert [r.k for r in df.orderBy(F.col("k").asc_nulls_last()).collect()] == ["B", "a", "b", None]


def test_lenient_integer_parsing(spark):
    df = spark.createDataFrame([("12.7",), ("1e3",), ("x",), ("3000000000",), (" -4.9 ",), (None,)], "t string")
    rows = df.select(parse_int_lenient("t").alias("v"), int_parse_problem("t").alias("p")).collect()
    assert [r.v for r in rows] == [12, 1000, None, None, -4, None]
    assert [r.p for r in rows] == [None, None, "not a number", "out of range", None, None]


def test_month_day_year_timestamps(spark):
    df = spark.createDataFrame([("7/3/2023 1:05:09 PM",), ("07/03/2023 13:05:09",), ("2023-07-03",), ("13/40/2023 1:00:00 PM",)], "t string")
    assert [r.d for r in df.select(parse_mdy_date("t").alias("d")).collect()] == [dt.date(2023, 7, 3)] * 2 + [None, None]


def test_date_from_file_name(spark):
    df = spark.createDataFrame([("travel_2023-06-30.xlsx",), ("travel_2023-02-30",), ("travel",)], "n string")
    assert [r.d for r in df.select(date_from_name_suffix("n").alias("d")).collect()] == [dt.date(2023, 6, 30), None, None]


def test_first_row_per_key_uses_the_order_columns(spark):
    df = spark.createDataFrame([("k", 3, "late"), ("k", 1, "early"), (None, 2, "n")], "k string, o int, v string")
    got = {r.k: r.v for r in first_row_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"k": "early", None: "n"}


def test_running_totals_match_a_single_window(spark):
    rows = [("A", dt.date(2023, 1, d % 3 + 1), f"S{d % 5}", float(d)) for d in range(40)] + [
        ("A", None, "S1", 5.0), ("A", None, None, None), ("B", dt.date(2023, 1, 1), "S1", None),
    ]
    df = spark.createDataFrame(rows, "g string, d date, s string, a double").distinct()
    got = {tuple(r[:4]): (r.position, r.cumulative_amount) for r in running_totals(df, "g", ["d", "s", "a"], "a").collect()}
    w = Window.partitionBy("g").orderBy(F.col("d").asc_nulls_last(), F.col("s").asc_nulls_last(), F.col("a").asc_nulls_last())
    ref = df.select("*", F.row_number().over(w).alias("p"), F.sum(F.coalesce("a", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    want = {tuple(r[:4]): (r.p, r.c) for r in ref.collect()}
    assert got == want


def test_column_ranges_and_relocation(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, `Area b` int, `area c` int, d int")
    assert select_range(df, "Area b", "area c").columns == ["Area b", "area c"]
    assert drop_range(df, "Area b", "area c").columns == ["a", "d"]
    assert drop_matching(df, "AREA").columns == ["a", "d"]
    assert relocate(df, ["d"], after="a").columns == ["a", "d", "Area b", "area c"]


def test_union_rejects_mixed_types(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("1",)], "x string")
    try:
        union_by_name_checked(a, b)
    except TypeError:
        pass
    else:
        raise AssertionError("mixed types must be rejected")


def test_unpivot_keeps_nulls_and_positions(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, p double, q double")
    rows = unpivot_with_position(df, ["id"], ["p", "q"], ["P", "Q"]).collect()
    assert [(r.name, r.position, r.value) for r in rows] == [("P", 1, None), ("Q", 2, 2.0)]


def test_coding_audit_flags(spark):
    rows = [
        ("D1", "GH/ID", "TB; PMI", "TB", False, False),
        ("D2", "GH/ID", "TB", "OHA", True, True),
        ("D3", "GH/OHA", "OHA", "OHA", False, False),
        ("D4", "GH/PRH", "PRH", "OHS", False, True),
        ("D5", "AFR/SD", "TB", "PMI", True, False),
        ("D6", "GH/ID", "TB", None, False, None),
        ("D7", None, None, "TB", None, None),
        ("D8", "GH/PRH", "PRH", "MCH(N", None, None),
    ]
    assignment = spark.createDataFrame(
        [(d, o, e) for d, o, e, *_ in rows], "document_number string, managing_organization string, spsd_area_entities string"
    )
    register = spark.createDataFrame([(d, c) for d, _, _, c, *_ in rows], "award_number string, original_coding string")
    got = {r.document_number: (r.flag_1, r.flag_2) for r in awards.coding_audit(assignment, register).collect()}
    assert got == {d: (f1, f2) for d, _, _, _, f1, f2 in rows}


PLAN_STATUS_CASES = [
    ("Clinics", "TBD", "Local", "Local", "Local", "TBD", "TBD - Expected Local"),
    ("Clinics", "A-1", "Local", "Local", "Local", None, None),
    ("Clinics", "TBD", "Local", "Local", None, "TBD", "TBD - Expected Local"),
    ("Clinics", "TBD", "Local", None, "Local", "TBD", "TBD - Expected Local"),
    ("Clinics", "TBD", None, "Local", "Local", "TBD", None),
    ("Clinics", "TBD", "Other", "Other", "Other", "TBD", None),
    ("Program support", "TBD", "Other", None, None, "TBD", "TBD - Expected USAID Staffing/Operations"),
    ("STARTUP", "A-1", "TBD - Unknown", None, None, "Award Number not blank, marked as TBD", "USAID Staffing/Operations"),
    ("STARTUP", "A-1", None, None, None, None, None),
    ("Clinics", "A-1", "TBD - Unknown", "TBD - Unknown", "TBD - Expected Local", "Award Number not blank, marked as TBD", "TBD - Expected Local"),
    ("Clinics", None, "TBD - Unknown", "TBD - Unknown", None, "Award Number not blank, marked as TBD", "TBD - Unknown"),
]


def test_plan_tbd_flag_and_final_status(spark):
    df = spark.createDataFrame(
        [c[:5] for c in PLAN_STATUS_CASES],
        "implementing_mechanism string, award_number string, mechanism_status_all_hp string,"
        " mechanism_status_all_hp_2020_2022 string, mechanism_status_apr2023 string",
    ).withColumn("i", F.monotonically_increasing_id())
    df = df.withColumn("tbd_flag", operating_plan.plan_tbd_flag()).withColumn("status_final", operating_plan.status_final())
    got = [(r.tbd_flag, r.status_final) for r in df.orderBy("i").collect()]
    assert got == [(c[5], c[6]) for c in PLAN_STATUS_CASES]


def test_exact_quantiles_match_linear_interpolation(spark):
    import random

    import numpy as np

    rnd = random.Random(3)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 9), ("hot", 3000), ("neg", 200)]:
        for _ in range(n):
            rows.append((g, rnd.choice([0.0, 1.0, 2.0, 1024.0, 1024.5, -3.5, 1e9 + 0.25, rnd.uniform(-1e6, 1e6), round(rnd.lognormvariate(8, 2), 2)])))
    rows.append(("c", None))
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.25, 0.5, 0.75]).collect()}
    assert set(got) == {"a", "b", "c", "hot", "neg"}
    for g, (n, *qs) in got.items():
        vals = np.array(sorted(v for k, v in rows if k == g and v is not None))
        assert n == len(vals)
        for q, p in zip(qs, (0.25, 0.5, 0.75)):
            assert abs(q - float(np.quantile(vals, p))) <= 1e-6 * max(1.0, abs(q))


def test_award_master_first_row_with_extreme_row_numbers(spark):
    from ledgerloom.sources.tables import SCHEMAS

    # Made-up obligation lines: GH has the smallest row number, but HL always comes first.
    base = dict(vendor_name="V", program_area="HL.1", program_area_name="HIV/AIDS", cor_aor_name="C", contact="x",
                obligation_header_description="d", equivalent_spsd_area_code=None, original_fy=2022, obligated_amount=1.0,
                report_parameter="6/28/2023 4:12:45 PM")
    rows = [
        dict(base, row_no=-5, extract="GH", document_number="A1", managing_organization="GH/late"),
        dict(base, row_no=2**60, extract="HL", document_number="A1", managing_organization="GH/first"),
        dict(base, row_no=2**61, extract="HL", document_number="A1", managing_organization="GH/second"),
    ]
    names = [f.name for f in SCHEMAS["obligations"].fields]
    obligations = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["obligations"])
    areas = spark.createDataFrame([("HL.1 HIV/AIDS", "OHA")], SCHEMAS["spsd_areas"])
    got = awards.award_master(obligations, areas).collect()
    assert [(r.document_number, r.managing_organization, r.spsd_area_entities) for r in got] == [("A1", "GH/first", "OHA")]
    assert got[0].as_of_date == dt.date(2023, 6, 28)


def test_running_totals_split_a_single_heavy_group(spark):
    # One made-up award holds every row; range partitions cut it into several tasks.
    rows = [("A", dt.date(2023, 1, 1 + d % 28), f"S{d:04d}", float(d % 7) if d % 11 else None) for d in range(500)]
    df = spark.createDataFrame(rows, "g string, d date, s string, a double")
    out = running_totals(df, "g", ["d", "s", "a"], "a", partitions=6)
    got = sorted((r.position, r.cumulative_amount) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    want, acc = [], 0.0
    for i, r in enumerate(ordered, start=1):
        acc += r[3] or 0.0
        want.append((i, acc))
    assert got == want


def test_strict_if_else_and_text_suffix(spark):
    from ledgerloom.functions.expressions import if_else_strict, in_list, suffix

    df = spark.createDataFrame([(True, "travel_2023-06-30"), (False, "ab"), (None, None)], "t boolean, s string")
    rows = df.select(
        if_else_strict(F.col("t"), "yes", "no").alias("c"), suffix("s", 10).alias("x"), in_list("s", ["ab"]).alias("i")
    ).collect()
    assert [(r.c, r.x, r.i) for r in rows] == [("yes", "2023-06-30", False), ("no", "ab", True), (None, None, False)]
