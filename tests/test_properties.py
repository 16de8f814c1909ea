"""Properties of the operators on generated small tables (made up for the tests).

Keys are drawn from a tiny alphabet with NULLs so collisions, repeats and NULL keys are
frequent.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import first_row_per_key, strict_sum
from ledgerloom.operators.joins import anti_join, left_join, semi_join
from ledgerloom.operators.sketches import bernoulli_sample

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
ROWS = st.lists(st.tuples(KEYS, st.integers(-5, 5)), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows, value="v"):
    return spark.createDataFrame(rows, f"k string, {value} int")


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_left_join_keeps_every_left_row(spark, left, right):
    out = left_join(_df(spark, left), _df(spark, right, "w"), ["k"]).collect()
    right_keys = Counter(k for k, _ in right)
    expected = sum(max(1, right_keys[k]) for k, _ in left)
    assert len(out) == expected
    assert Counter((r.k, r.v) for r in out) >= Counter(left) or not left


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_anti_and_semi_join_partition_the_left_rows(spark, left, right):
    l, r = _df(spark, left), _df(spark, right, "w")
    anti = Counter(map(tuple, anti_join(l, r, ["k"]).collect()))
    semi = Counter(map(tuple, semi_join(l, r, ["k"]).collect()))
    assert anti + semi == Counter(left)
    keys = {k for k, _ in right}
    assert all(k not in keys for k, _ in anti)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_aggregates_do_not_depend_on_partitioning(spark, rows, parts):
    df = _df(spark, rows)

    def result(d):
        return sorted(map(tuple, d.groupBy("k").agg(strict_sum("v").alias("s"), F.count(F.lit(1)).alias("n")).collect()), key=str)

    assert result(df) == result(df.repartition(parts))


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 50)), max_size=12, unique_by=lambda t: t[1]))
def test_first_row_per_key_is_the_smallest_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int").withColumn("v", F.col("o") * 10)
    got = {r.k: (r.o, r.v) for r in first_row_per_key(df.repartition(3), ["k"], ["o"]).collect()}
    want = {}
    for k, o in rows:
        if k not in want or o < want[k][0]:
            want[k] = (o, o * 10)
    assert got == want


@SETTINGS
@given(rows=ROWS, seed=st.integers(0, 1000))
def test_sample_is_a_reproducible_sub_multiset(spark, rows, seed):
    df = _df(spark, rows)
    a = Counter(map(tuple, bernoulli_sample(df, 0.5, seed).collect()))
    b = Counter(map(tuple, bernoulli_sample(df.repartition(4), 0.5, seed).collect()))
    assert a == b
    assert not (a - Counter(rows))
