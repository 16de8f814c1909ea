"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon is learnt from labelled documents: words and word beginnings that are far more
frequent in toxic ones, each counted by its different surroundings, so that copies of one
document do not vote. Ten features per document follow from it: lexicon densities and
strength, closeness to second-person words, capitals, exclamation and question marks, and
words spelt with digits or signs for letters (which also match the lexicon). Boosted trees
turn them into a probability, and isotonic regression calibrates it on documents that the
trees have not seen.

Fitting uses at most about ``FIT_TOXIC`` toxic and ``FIT_CLEAN`` other labelled documents,
chosen by a hash of their id. Scoring reads every whole text once and shuffles nothing.

Rows: a missing text counts as empty; empty texts get a score too. Labels that are NULL are
ignored, and a document with several labels counts as toxic if one says so. If the labels
lack one of the two classes, every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import textvec as tv
from ledgerloom.session import materialize

FIT_TOXIC, FIT_CLEAN = 4_000, 12_000
THRESHOLD = 0.3
FEATURES, SCORE = "__toxicity_features", "__toxicity_score"

WORD = tv.byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF), (0x24, 0x24), (0x40, 0x40))
# Digits and signs that stand for letters in disguised words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[list(b"013457$@")] = list(b"oieastsa")
PREFIXES = (4, 5, 6)  # bytes of a word's beginning that count as lexicon entries
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros eres"
)


class Words:
    """Words of a run of documents: hashes of each whole word and of its beginnings."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.low = tv.lower_latin(data)
        plain = LETTERS[self.low]
        self.starts, self.at = tv.runs(WORD[self.low], offsets)
        self.whole = tv.hash_pieces(plain, self.starts, WORD, fold=False)
        self.document = np.repeat(np.arange(len(offsets) - 1), np.diff(self.at))
        padded = np.concatenate([plain, np.zeros(max(PREFIXES), np.uint8)])
        inside = np.concatenate([WORD[self.low], np.zeros(max(PREFIXES), bool)])
        total, whole = np.zeros(len(self.starts), np.uint64), np.ones(len(self.starts), bool)
        self.keys = [self.whole]
        for i in range(max(PREFIXES)):
            here = self.starts + i
            whole = whole & inside[here]
            total = (total + padded[here] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if i + 1 in PREFIXES:
                self.keys.append(np.where(whole, tv.mix(total + np.uint64(i)), np.uint64(0)))


_YOU = np.unique(Words(np.frombuffer(SECOND_PERSON.encode(), np.uint8), np.array([0, len(SECOND_PERSON.encode())])).whole)


class Lexicon:
    """Weights of lexicon entries by hash, with a sieve that passes few other words."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes, self.weights = hashes[order], weights[order]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def weigh(self, words: Words) -> np.ndarray:
        """Largest weight among a word's entries, 0 for words outside the lexicon."""
        out = np.zeros(len(words.starts))
        for key in words.keys:
            near = np.flatnonzero(self.sieve[(key >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, key[near]), len(self.hashes) - 1)
            near, place = near[self.hashes[place] == key[near]], place[self.hashes[place] == key[near]]
            out[near] = np.maximum(out[near], self.weights[place])
        return out


def _features(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    words, n = Words(data, offsets), len(offsets) - 1
    weight = lexicon.weigh(words) if len(lexicon.hashes) else np.zeros(len(words.starts))
    per_document = lambda values: np.bincount(words.document, weights=values, minlength=n)
    count, size = np.maximum(np.diff(words.at), 1), np.maximum(np.diff(offsets), 1)
    strong, listed = weight >= np.log(100), weight > 0
    you = np.isin(words.whole, _YOU)
    close = you.copy()
    for i in (1, 2, 3):
        close[i:] |= you[:-i]
        close[:-i] |= you[i:]
    bytes_in = lambda inside: np.diff(np.concatenate([[0], np.cumsum(inside)])[offsets])
    signs = np.concatenate([[0], np.cumsum(LETTERS[words.low] != words.low)])
    ends = tv.run_ends(WORD[words.low], words.starts, offsets)
    disguised = (signs[ends] > signs[words.starts]) & (signs[ends] - signs[words.starts] < ends - words.starts)
    most = np.zeros(n)
    np.maximum.at(most, words.document[listed], weight[listed])
    columns = [
        per_document(strong) / count, np.log1p(per_document(strong)), per_document(weight) / count, np.log1p(per_document(listed)),
        most, per_document(listed & close) / count, bytes_in((data >= 0x41) & (data <= 0x5A)) / size,
        bytes_in((data == 0x21) | (data == 0x3F)) / size, per_document(disguised) / count, np.log1p(np.diff(words.at)),
    ]
    return np.stack(columns, axis=1)


def with_features(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents with all their columns and an array of features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tv.chunks(batches):
            table = _features(data, offsets, lexicon)
            ends = pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(ends, pa.array(table.ravel()))], [*rows.schema.names, FEATURES])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return tv.map_texts(documents, run, f"{kinds}, {FEATURES} array<double>")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different (entry, neighbouring words) of each run of documents."""
    for _, data, offsets in tv.chunks(batches):
        words = Words(data, offsets)
        if not len(words.starts):
            continue
        around = np.roll(words.whole, 1) * np.uint64(3) + np.roll(words.whole, -1)
        pairs = np.concatenate([np.stack([key, around], axis=1)[key != 0] for key in words.keys])
        pairs = pairs[np.unique(tv.mix(pairs[:, 0] * np.uint64(5) + pairs[:, 1]), return_index=True)[1]]
        yield pa.RecordBatch.from_arrays([pa.array(tv.as_long(pairs[:, i])) for i in (0, 1)], ["entry", "around"])


def _holders(entries: np.ndarray):
    """Task code: in how many documents each entry occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in tv.chunks(batches):
            words = Words(data, offsets)
            found = [np.stack([np.searchsorted(entries, key[i]), words.document[i]], axis=1) for key in words.keys for i in [np.flatnonzero(np.isin(key, entries))]]
            which, counts = np.unique(np.unique(np.concatenate(found), axis=0)[:, 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tv.as_long(entries[which])), pa.array(counts)], ["entry", "documents"])

    return run


def learn_lexicon(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int, least_ratio: float = 20.0) -> Lexicon:
    """Entries at least ``least_ratio`` times as frequent in toxic documents, weighted by the log of that ratio."""
    seen = tv.map_texts(toxic.select("text"), _surroundings, "entry long, around long").distinct().groupBy("entry").count()
    common = seen.where(F.col("count") >= max(4, n_toxic // 100)).select("entry").toPandas()
    entries = np.sort(common["entry"].to_numpy(np.int64).view(np.uint64))

    def share(documents: DataFrame, n: int) -> np.ndarray:
        held = tv.map_texts(documents.select("text"), _holders(entries), "entry long, documents long").groupBy("entry").agg(F.sum("documents").alias("n")).toPandas()
        out = np.full(len(entries), 0.5)
        out[np.searchsorted(entries, held["entry"].to_numpy(np.int64).view(np.uint64))] += held["n"].to_numpy()
        return out / (n + 1)

    ratio = share(toxic, n_toxic) / share(clean, n_clean)
    return Lexicon(entries[ratio >= least_ratio], np.log(ratio[ratio >= least_ratio]))


def fit_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn from labels (doc_id, toxic); the result adds the column ``SCORE`` to any documents."""
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
    marks = materialize(marks.where("_toxic IN (0, 1)"), "labels")
    totals = {r["_toxic"]: r["count"] for r in marks.groupBy("_toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        constant = float(totals.get(1, 0) > 0)
        return lambda docs: docs.withColumn(SCORE, F.lit(constant))
    draw = F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(1_000_000))
    kept = F.when(F.col("_toxic") == 1, F.lit(FIT_TOXIC / totals[1])).otherwise(F.lit(FIT_CLEAN / totals[0])) * 1_000_000
    sample = documents.select(F.col("doc_id").cast("long").alias("_id"), "text").join(F.broadcast(marks.where(draw < kept)), "_id")
    sample = materialize(sample, "labelled-documents")
    counts = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    lexicon = learn_lexicon(sample.where("_toxic = 1"), sample.where("_toxic = 0"), counts.get(1, 0), counts.get(0, 0))

    rows = with_features(sample, lexicon).select("_id", F.col("_toxic").cast("double").alias("label"), array_to_vector(FEATURES).alias("features"))
    rows = materialize(rows.coalesce(4), "features")
    aside = F.pmod(F.xxhash64("_id", F.lit(11)), F.lit(4)) == 0
    booster = GBTClassifier(featuresCol="features", labelCol="label", predictionCol="__prediction", maxIter=20, maxDepth=3, stepSize=0.2, seed=1)
    booster = booster.setRawPredictionCol("__raw").setProbabilityCol("__probability")
    fit = lambda part: part if part.select("label").distinct().count() == 2 else rows
    trees = booster.fit(fit(rows.where(~aside)))
    toxic = vector_to_array("__probability")[1]
    calibration = IsotonicRegression(featuresCol="__chance", labelCol="label", predictionCol=SCORE).fit(
        trees.transform(fit(rows.where(aside))).select("label", toxic.alias("__chance"))
    )

    def score(docs: DataFrame) -> DataFrame:
        scored = trees.setFeaturesCol("__vector").transform(with_features(docs, lexicon).withColumn("__vector", array_to_vector(FEATURES)))
        scored = calibration.transform(scored.withColumn("__chance", toxic))
        return scored.drop(FEATURES, "__vector", "__chance", "__raw", "__probability", "__prediction")

    return score


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with all their columns and ``SCORE``, learnt from labels outside the held-out quarter."""
    return fit_scorer(documents, labels.where(~held_out(F.col("doc_id"))))(documents)


def document_toxicity(spark, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document of ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(SCORE).alias("score"), (F.col(SCORE) >= THRESHOLD).cast("int").alias("predicted")
    )
