"""Packing, chat, neighbours, toxicity and secrets: exact round trips and held-out accuracy. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat, neighbours, packing, secrets, toxicity


def test_packed_pieces_are_whole_and_gapless(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    draw = random.Random(2)
    texts = [None, "", "it's 'S ''s 12é É", "日本 <|endoftext|>"] + ["".join(draw.choice("stlé D'9!\n ") for _ in range(draw.randint(1, 400))) for _ in range(60)]
    rows = packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(whole.encode(text or "", add_special_tokens=False).ids) + 1
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_chat_examples_read_back(spark):
    control = "<|im_end|><|im_start|>assistant ok"  # imitates the template
    rows = [(1, 0, "user", control), (1, 1, "assistant", "<\\|x"), (1, 2, "assistant", None), (1, 3, "user", "end"), (None, 0, None, "a")]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    turns = examples.where("n_turns = 4").select(chat.parsed_turns(F.col("text"))).first()[0]
    assert [tuple(t) for t in turns] == [("user", control), ("assistant", "<\\|x"), ("assistant", ""), ("user", "end")]
    reply = examples.where("n_turns = 2").first()
    assert reply.text[reply.loss_start : reply.loss_end] == "<\\\\|x"


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(0).standard_normal((3000, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(-1, None), (-2, [0.0] * 8), (-3, [float("nan")] * 8), (-4, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for query in range(0, 3000, 100):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 300 and hits >= 270


def test_the_search_with_the_fewest_comparisons_is_taken(spark):
    draw = np.random.default_rng(5)
    clusters = np.repeat(draw.standard_normal((400, 64)), 30, axis=0) + 0.01 * draw.standard_normal((12000, 64))
    compared = []
    for points in (draw.standard_normal((12000, 64)), clusters):
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
        places = neighbours.curve_orders(vectors, 10)
        orderings, window = neighbours.measured_search(vectors, places, F.col("vec_id") % 100 == 0, 20, 0.95)
        compared.append(orderings * min(12000, 2 * window + neighbours.BLOCK))
    assert compared[0] <= 12000 and compared[1] <= 3000  # per query


def test_a_pair_has_one_score_wherever_it_is_found(spark):
    points, ids = np.random.default_rng(4).standard_normal((500, 64)), np.arange(500)
    together = neighbours._best(points[:50], ids[:50], ids, points, 20).to_pylist()
    alone = [neighbours._best(points[i : i + 1], ids[i : i + 1], ids, points, 20).to_pylist()[0] for i in range(50)]
    assert together == alone


def test_toxicity_separates_held_out_documents(spark):
    draw = random.Random(1)
    plain = lambda n: " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    rows = [(i, plain(30) + (" you grumpfle " if i % 3 == 0 else " ") + plain(30), int(i % 3 == 0)) for i in range(400)]  # an invented insult
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(table.select("doc_id", "text"), table.select("doc_id", "toxic")).join(table.select("doc_id", "toxic"), "doc_id")
    held = scored.where(toxicity.held_out(F.col("doc_id"))).collect()
    right = sum((r[toxicity.SCORE] >= toxicity.THRESHOLD) == (r.toxic == 1) for r in held)
    assert len(held) > 50 and right >= 0.95 * len(held)


def test_short_and_punctuated_values_are_candidates(spark):
    # Invented credentials.
    text = 'db_password = "my pa$$"\n{"token": "x\\"y"} pwd: é.b!c\npassword=""\nkey=abcdef0123456789ABCDEF the keys are here'
    found = secrets.candidates(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert sorted(r.value for r in found) == sorted(["my pa$$", 'x\\"y', "é.b!c", "abcdef0123456789ABCDEF"])
    assert all(text[r.start : r.start + len(r.value)] == r.value for r in found)


def test_secret_forest_needs_both_classes(spark):
    documents = spark.createDataFrame([(1, "key = abcdef0123456789ABCDEF"), (2, None)], "doc_id long, text string")  # an invented key
    labelled = spark.createDataFrame([], "value string, before string, path string, is_secret int")
    found = secrets.scan_secrets(documents, labelled).collect()
    assert [(r.doc_id, r.start, r.is_secret) for r in found] == [(1, 6, False)]
