"""Phrase mining against brute force, on small tables with odd rows. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import collocations


def by_brute_force(rows, least, most):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            value, k = min(cuts)
            found.append((-value, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (value, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -value))
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations.tv, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(collocations, "TILE", 4)
    draw = random.Random(4)
    words = ["the", "The", "of", "é", "ÉA", "new-york", "a", "b"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(None, "en"), ("", None), (". , !\n", "de"), ("one", "x"), ("a a a a a a a a a a a a a", "x")]
    for i in range(300):
        own = draw.choices(words, weights, k=draw.randint(1, 150))
        own[:0] = ["Bill", "of", "rights"] * (i % 3)
        rows.append(("".join(w + draw.choice([" "] * 12 + ["\t ", ", ", "\r\n", ". "]) for w in own), draw.choice(["en", "en", "de", None])))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, word string, n int").repartition(4)
    got = sorted(tuple(r) for r in collocations.collocations(table, 10, 50).collect())
    assert got == by_brute_force(rows, 10, 50) and len(got) > 100


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles():
    draw = np.random.default_rng(3)
    left, right = (np.minimum(draw.geometric(0.01, 200_000) - 1, 2000) for _ in range(2))
    a, b, n = collocations.count_pairs(left, right, 2001)
    assert Counter(zip(left.tolist(), right.tolist(), strict=True)) == dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True))


def test_scores_are_exact_for_large_counts(spark):
    rows = [(10**12 + 7, 10**12 + 9, 10**12 + 8), (123456789012, 987654321098, 923456789012), (10, 10, 10)]
    table = spark.createDataFrame(rows, "a long, l long, r long").withColumn("s", collocations.score(F.col("a"), F.col("l"), F.col("r")))
    assert [r.s for r in table.collect()] == [1_000_000 * a * a // (l * r) for a, l, r in rows]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
