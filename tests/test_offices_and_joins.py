"""Joins with wildcards and dates against brute force, and office suggestions on made-up subawards."""

from __future__ import annotations

import datetime as dt
import random

from ledgerloom.operators.joins import as_of_join, wildcard_semi_join
from ledgerloom.plans import offices


def test_a_null_matches_any_value_in_loose_columns(spark):
    draw = random.Random(2)
    make = lambda n: [(draw.choice(["a", "b", None]), draw.choice(["x", "y", "z", None]), draw.choice([1, 2, 3, None])) for _ in range(n)]
    for size in (3, 12):
        left, right = make(60), make(size)
        kinds = "k string, u string, v int"
        got = wildcard_semi_join(spark.createDataFrame(left, kinds), spark.createDataFrame(right, kinds), ["k"], ["u", "v"])
        fits = lambda a, b: a is None or b is None or a == b
        expected = {l for l in left if any(l[0] == r[0] and fits(l[1], r[1]) and fits(l[2], r[2]) for r in right)}
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_values_hold_from_their_date_on(spark):
    day = lambda d: d and dt.date(2023, 1, d)
    left = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(6)), ("a", day(30)), ("a", None), ("b", day(9)), (None, day(9))], "k string, at date")
    right = spark.createDataFrame([("a", day(5), "first"), ("a", day(20), None), (None, day(1), "none")], "k string, since date, v string")
    got = {(r.k, r["at"]): r.v for r in as_of_join(left, right, ["k"], "at", "since", ["v"]).collect()}
    assert got == {("a", day(1)): "first", ("a", day(5)): "first", ("a", day(6)): "first", ("a", day(30)): None, ("a", None): "first", ("b", day(9)): None, (None, day(9)): "none"}


KINDS = (
    "{} string, subaward_number string, subawardee_name string, subaward_description string, subawardee_country_name string,"
    " subaward_pop_country_name string, subaward_amount double, subaward_action_date date"
)


def subaward_rows(draw, award, own_offices, n, telling):
    """Made-up subawards whose descriptions name their office's field if ``telling``."""
    out = []
    for i in range(n):
        office = draw.choice(own_offices)
        words = [draw.choice(["support", "clinics", "data", "youth"]) for _ in range(4)] + ([f"about {office}"] if telling else [])
        out.append((award, f"{award}-{i}", f"Org {draw.randrange(50)}", " ".join(words), "Kenya", None, float(draw.randrange(10**6)), None, office))
    return out


def test_offices_are_learned_where_subawards_tell_them(spark):
    draw = random.Random(5)
    rows = sum((subaward_rows(draw, f"A{i}", ["TB", "PMI", "PRH"][i % 3 :], 40, True) for i in range(12)), [])
    history = spark.createDataFrame(rows, KINDS.format("contract_piid") + f", {offices.OFFICE} string")
    queue = [("A0", "n1", "Org", "data about PMI", "Kenya", None, 5.0, None), ("A2", "n2", "Org", "about TB", None, None, None, None), ("new", "n3", None, "about TB", None, None, None, None)]
    suggested, accuracy = offices.suggested_offices(spark.createDataFrame([*queue, queue[0]], KINDS.format("document_number")), history)
    got = {r.subaward_number: (r.suggested_office, r.confidence) for r in suggested.collect()}
    assert {k: v[0] for k, v in got.items()} == {"n1": "PMI", "n2": "PRH", "n3": "TB"}  # A2 has one office
    assert all(0 < v[1] <= 1 for v in got.values()) and suggested.count() == 3
    figures = accuracy.first()
    assert figures.accuracy > 0.95 > 0.75 > figures.most_frequent_accuracy and figures.n_held_out > 50


def test_the_most_frequent_office_remains_where_they_tell_nothing(spark):
    draw = random.Random(6)
    rows = subaward_rows(draw, "A", ["TB", "TB", "TB", "PMI"], 300, False)
    history = spark.createDataFrame(rows, KINDS.format("contract_piid") + f", {offices.OFFICE} string")
    queue = history.withColumnRenamed("contract_piid", "document_number")
    suggested, accuracy = offices.suggested_offices(queue, history)
    figures = accuracy.first()
    assert figures.accuracy >= figures.most_frequent_accuracy - 0.03
    assert suggested.where("suggested_office = 'TB'").count() > 280
    nothing, _ = offices.suggested_offices(queue, history.limit(0))
    assert {(r.suggested_office, r.confidence) for r in nothing.collect()} == {(None, None)}
