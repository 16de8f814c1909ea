"""Entity resolution on made-up names and on the test tables."""

from __future__ import annotations

import random

from ledgerloom import jobs
from ledgerloom.plans import entities
from tests.conftest import data_dir


def test_spellings_of_one_organization_share_an_entity(spark):
    # Made-up organization names with case, accent, punctuation, legal-form and word-order variants.
    names = [
        ("a", "Mirben Santé Association"), ("b", "MIRBEN SANTE ASSOCIATION"), ("c", " Mirben  Santé Association "),
        ("a", "Zegor Foundation Inc."), ("b", "Zegor Foundation, Inc"), ("c", "zegor foundation"),
        ("a", "Hope & Care Ltd"), ("b", "Hope and Care Limited"), ("c", "Care and Hope"),
        ("a", "Zegor Trust"), ("a", "NA"), ("b", "  "), ("c", None),
    ]
    occ = entities.name_occurrences({"x": spark.createDataFrame(names, "source string, name string").select("name")})
    got = {r.name: r.entity_id for r in entities.resolve_entities(occ).collect()}
    assert "NA" not in got and "  " not in got
    groups = [
        {"Mirben Santé Association", "MIRBEN SANTE ASSOCIATION", " Mirben  Santé Association "},
        {"Zegor Foundation Inc.", "Zegor Foundation, Inc", "zegor foundation"},
        {"Hope & Care Ltd", "Hope and Care Limited", "Care and Hope"},
        {"Zegor Trust"},
    ]
    ids = [{got[n] for n in g} for g in groups]
    assert all(len(i) == 1 for i in ids)
    assert len(set().union(*ids)) == len(groups)


def _one_slip(a: str, b: str) -> bool:
    """Whether one letter added, dropped or changed, or two neighbours swapped, turns ``a`` into ``b``."""
    if len(a) == len(b):
        other = [i for i in range(len(a)) if a[i] != b[i]]
        return len(other) == 1 or (len(other) == 2 and other[1] == other[0] + 1 and a[other[0]] == b[other[1]] and a[other[1]] == b[other[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspellings_equal_brute_force(spark):
    # Made-up one- and two-word names over few letters, so that many are a slip apart.
    rng = random.Random(7)
    forms = {}
    for _ in range(600):
        words = ["".join(rng.choice("ab") for _ in range(rng.randint(5, 8))) for _ in range(rng.randint(1, 2))]
        forms[" ".join(sorted(words))] = rng.choice([1, 2, 9, 10, 30, 200])
    forms |= {"zegor1 zegorfund": 1, "zegor2 zegorfund": 500}  # digits tell names apart

    def slip(a: str, b: str) -> bool:
        a, b = a.split(), b.split()
        return any(
            a[:i] + a[i + 1 :] == b[:j] + b[j + 1 :] and min(len(v), len(w)) >= 6 and (v + w).isalpha()
            and v[0] == w[0] and _one_slip(v[1:], w[1:])
            for i, v in enumerate(a) for j, w in enumerate(b)
        )

    meant = {}
    for a, n in forms.items():
        near = [(-m, b) for b, m in forms.items() if m >= 10 * n and slip(a, b)]
        if near:
            meant[a] = min(near)[1]
    want = {a: b for a, b in meant.items() if b not in meant}
    got = entities.misspellings(spark.createDataFrame(list(forms.items()), "entity string, n long"), ratio=10)
    assert {r.entity: r.meant for r in got.collect()} == want
    assert len(want) > 50


def test_misspelt_names_join_their_organization(spark):
    # Made-up names: two organizations a letter apart, both in regular use, and slips in rare rows.
    usual = [("Velmira Health Alliance", 600), ("Velmora Health Alliance", 300)]
    slips = ["Velmira Helath Alliance", "VELMIRA HEALTH ALIANCE", "Alliance, Velmira Healthh", "Velmira Heal Alliance"]
    rows = [(n,) for n, k in usual for _ in range(k)] + [(n,) for n in slips]
    got = {r.name: r for r in entities.resolve_entities(entities.name_occurrences({"x": spark.createDataFrame(rows, "name string")})).collect()}
    assert {got[n].entity_name for n in slips[:3]} == {"Velmira Health Alliance"}
    assert len({got[n].entity_id for n in [usual[0][0], *slips[:3]]}) == 1
    assert len({got[n].entity_id for n in [usual[0][0], usual[1][0], slips[3]]}) == 3


def test_entities_on_tables_are_consistent(spark):
    rows = jobs.vendor_entity_resolution(spark, data_dir("odd")).collect()
    by_canonical: dict = {}
    for r in rows:
        by_canonical.setdefault(r.canonical_name, set()).add(r.entity_id)
    assert all(len(v) == 1 for v in by_canonical.values())
    assert len({r.name for r in rows}) == len(rows)
    names_of = {}
    for r in rows:
        names_of.setdefault(r.entity_id, set()).add(r.name)
    assert all(r.entity_name in names_of[r.entity_id] for r in rows)
