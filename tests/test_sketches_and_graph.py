"""Approximate reports, sampling and components checked against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.sketches import bernoulli_sample, heavy_hitters
from ledgerloom.plans import subawards
from tests.conftest import data_dir


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_subawardee_counts_within_five_percent(spark, folder_name):
    folder = data_dir(folder_name)
    got = {r[0]: r[1] for r in jobs.approx_subawardee_counts(spark, folder).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT subaward_pop_country_name, count(DISTINCT subawardee_name) FROM read_parquet('{folder}/subaward_current.parquet') "
            "WHERE subaward_pop_country_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for country, true in exact.items():
        assert abs(got[country] - true) <= math.ceil(0.05 * true), country


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, folder_name):
    folder = data_dir(folder_name)
    rows = jobs.subaward_amount_quantiles(spark, folder).collect()
    groups: dict = {}
    for org, amount in duckdb.sql(
        f"SELECT managing_organization, subaward_amount FROM (SELECT DISTINCT * FROM read_parquet('{folder}/subaward_current.parquet')) "
        "WHERE subaward_amount IS NOT NULL"
    ).fetchall():
        groups.setdefault(org, []).append(amount)
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.managing_organization])
        n = len(values)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be an amount of the group"
            assert min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_error_bound_with_a_small_sketch(spark):
    # Made-up skewed names: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"name{i % 700}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "name string").repartition(7)
    tracked = 50
    got = heavy_hitters(df, "name", 5, tracked).collect()
    true = Counter(r[0] for r in rows if r[0] is not None)
    n = sum(true.values())
    assert got[0].value == "hot"
    for r in got:
        assert abs(true[r.value] - r.est_count) <= 3 * n / tracked


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_top_subawardees_contract_bounds(spark, folder_name):
    folder = data_dir(folder_name)
    got = jobs.approx_top_subawardees(spark, folder).collect()
    true = Counter(dict(duckdb.sql(
        f"SELECT subawardee_name, count(*) FROM read_parquet('{folder}/subaward_current.parquet') "
        "WHERE subawardee_name IS NOT NULL GROUP BY 1"
    ).fetchall()))
    n = sum(true.values())
    assert len(got) <= 10
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(true[r.subawardee_name] - r.est_count) <= 0.001 * n
    kth = sorted(true.values(), reverse=True)[min(10, len(true)) - 1]
    names = {r.subawardee_name for r in got}
    for name, c in true.items():
        if c > kth + 0.002 * n:
            assert name in names


def test_review_sample_is_reproducible_sub_multiset(spark):
    folder = data_dir("sf0.01")
    queue = subawards.new_subawards(spark.read.parquet(f"{folder}/subaward_current.parquet"),
                                    spark.read.parquet(f"{folder}/subaward_history.parquet"))
    cols = subawards.REVIEW_SAMPLE_COLUMNS
    base = Counter(tuple(r) for r in queue.select(*cols).collect())
    m = sum(base.values())
    first = Counter(tuple(r) for r in subawards.review_sample(queue, 0.1, 7).collect())
    again = Counter(tuple(r) for r in subawards.review_sample(queue.repartition(3), 0.1, 7).collect())
    assert first == again
    assert not (first - base)
    k = sum(first.values())
    assert abs(k - 0.1 * m) <= 4 * math.sqrt(0.1 * 0.9 * m)


def test_bernoulli_sample_treats_copies_as_separate_trials(spark):
    df = spark.createDataFrame([("x",)] * 2000, "v string")
    kept = bernoulli_sample(df, 0.25, 1).count()
    assert abs(kept - 500) <= 4 * math.sqrt(2000 * 0.25 * 0.75)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_on_a_long_chain(spark):
    # A path of 64 nodes plus a separate triangle and an isolated node.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(63)] + [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("z", "z")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _union_find(edges)
    assert got == {k: v for k, v in want.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_subawardee_award_components_match_union_find(spark, folder_name):
    folder = data_dir(folder_name)
    got = {r.document_number: (r.component, r.component_size) for r in jobs.subawardee_award_components(spark, folder).collect()}
    rows = duckdb.sql(
        f"SELECT DISTINCT document_number, subawardee_name FROM read_parquet('{folder}/subaward_current.parquet') "
        "WHERE document_number IS NOT NULL"
    ).fetchall()
    pairs = [("A:" + d, "A:" + d) for d, _ in rows] + [("A:" + d, "S:" + s) for d, s in rows if s is not None]
    roots = _union_find(pairs)
    comp = {d[2:]: roots[d][2:] for d in roots if d.startswith("A:")}
    sizes = Counter(comp.values())
    assert got == {d: (c, sizes[c]) for d, c in comp.items()}


def test_sample_of_a_heavily_repeated_row_is_split_into_chunks(spark):
    # One made-up value repeated 25,000 times, cut into chunks of 1,000 copies.
    df = spark.createDataFrame([("hot",)] * 25000 + [("cold",)] * 10, "v string")
    kept = bernoulli_sample(df, 0.2, 9, chunk=1000)
    n = kept.where("v = 'hot'").count()
    assert abs(n - 5000) <= 4 * math.sqrt(25000 * 0.2 * 0.8)
    again = bernoulli_sample(df.repartition(5), 0.2, 9, chunk=1000).where("v = 'hot'").count()
    assert again == n
    assert bernoulli_sample(df, 0.2, 9).where("v = 'hot'").count() == n
