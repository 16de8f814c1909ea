"""Removal of copied word spans against brute force. All texts are made up."""

import random
import re

import pytest

from ledgerloom.llm import copied_spans


def left_by_brute_force(rows, length):
    """{doc_id: (words, removed words, text left)} where only smaller ids remove words."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, out = {}, {}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][p : p + length]), i)
    for i, own in words.items():
        gone = [False] * len(own)
        for p in range(len(own) - length + 1):
            if first[tuple(own[p : p + length])] < i:
                gone[p : p + length] = [True] * length
        out[i] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("length", [50, 7])
def test_equals_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(copied_spans, "BLOCK", 40)
    draw = random.Random(length)
    vocabulary = ["".join(draw.choice("abcdéfg") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    make = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, phrase = [make(draw.randint(60, 300)) for _ in range(8)], make(length - 2)
    texts = [None, "", " \t\n", "one", "ab " * 300, "ab " * 90, " ".join(make(3000))]
    texts += [" ".join(b) for b in base] + ["\n ".join(base[0]), " ".join(base[1][5:] + base[2])]
    for b in base * 3:  # edited copies
        own = list(b)
        for _ in range(draw.randint(1, 4)):
            own[draw.randrange(len(own))] = draw.choice(vocabulary)
        texts.append(" ".join(own[draw.randrange(20) :]))
    for _ in range(25):  # a common phrase, shorter than a window, between other words
        near = draw.choice([make(1), make(2), vocabulary[:1]])
        texts.append(" ".join(make(30) + near + phrase + near + make(30)))
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, rows[9]]], "doc_id long, text string, words string, start int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in copied_spans.without_copied_spans(table, length).collect()}
    assert got == left_by_brute_force(rows, length)
    assert sum(g[1] for g in got.values()) > 2000


def test_rows_without_an_id_come_first_and_equal_ids_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text + " x"), (5, text), (5, text + " y"), (7, text)]
    table = spark.createDataFrame(rows[1:], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in copied_spans.without_copied_spans(table).collect())
    assert got == [(5, 0), (5, 0), (7, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in copied_spans.without_copied_spans(table).collect())
    assert got == [(0, 0), (5, 60), (5, 60), (7, 60)]
    assert copied_spans.without_copied_spans(table.limit(0)).count() == 0
