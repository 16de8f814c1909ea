"""Suggested offices for subawards that await designation, learned from the history.

An award belongs to few offices, so a suggestion is a choice among the offices that the history
records for the award. It starts from how often each of them had the award's subawards, and adds
what a naive Bayes model (Spark ML) reads from the subaward: its subawardee, countries, words of
the description, size and date.

How much the model counts beside the award's own record is measured: a fifth of the history is
kept out of learning, and the weight with the lowest log loss on it is taken. Where subawards
say nothing about their office, the weight is 0 and the award's most frequent office remains.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import normalize_name
from ledgerloom.operators.joins import left_join
from ledgerloom.plans.models import held_out_split
from ledgerloom.session import materialize

OFFICE = "cto_aor_person_id_pa_office"
SUBAWARD = ["document_number", "subaward_number", "subawardee_name", "subaward_description"]
TRAITS = ["subawardee_country_name", "subaward_pop_country_name", "subaward_amount", "subaward_action_date"]
WEIGHTS = [0.0, 0.1, 0.25, 0.5, 1.0]
BUCKETS = 1 << 12  # hashed features; with the offices they bound the size of the model
SMOOTHING = 0.05  # far below one per feature, so that offices with many subawards have no advantage


def with_features(rows: DataFrame) -> DataFrame:
    """Adds ``features``: hashed words about the subaward."""
    words = F.array_distinct(F.split(F.coalesce(normalize_name("subaward_description"), F.lit("")), " "))
    marked = lambda mark, c: F.concat(F.lit(mark), F.coalesce(c.cast("string"), F.lit("?")))
    terms = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("word "), w)),
        F.array(
            marked("to ", normalize_name("subawardee_name")), marked("based in ", F.col("subawardee_country_name")),
            marked("work in ", F.col("subaward_pop_country_name")), marked("digits ", F.floor(F.log10(F.greatest(F.abs("subaward_amount"), F.lit(1.0))))),
            marked("quarter ", F.date_trunc("quarter", "subaward_action_date").cast("date")),
        ),
    )
    return HashingTF(inputCol="_terms", outputCol="features", numFeatures=BUCKETS, binary=True).transform(rows.withColumn("_terms", terms)).drop("_terms")


def _award_records(labelled: DataFrame, n_offices: int) -> DataFrame:
    """(document_number, record): subawards of the award by office, as an array over all offices."""
    counts = labelled.groupBy("document_number", "label").agg(F.count("*").alias("n"))
    by_office = [F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0)).cast("double") for i in range(n_offices)]
    return counts.groupBy("document_number").agg(F.array(*by_office).alias("record"))


def _scores(rows: DataFrame, records: DataFrame, overall: list[float], model: NaiveBayesModel) -> DataFrame:
    """Adds ``record`` (the award's, or the whole history's where it has none) and ``evidence``.

    That is the model's log likelihood of each office in the record, less that of the likeliest.
    """
    prior = F.array(*[F.lit(float(p)) for p in model.pi])
    rows = left_join(rows, records, ["document_number"]).withColumn("own", F.col("record").isNotNull())
    rows = rows.withColumn("record", F.coalesce("record", F.array(*[F.lit(n) for n in overall])))
    likelihood = F.zip_with(vector_to_array("rawPrediction"), prior, lambda a, b: a - b)
    rows = model.transform(rows).withColumn("evidence", F.zip_with("record", likelihood, lambda n, e: F.when(n > 0, e)))
    rows = rows.withColumn("likeliest", F.array_max("evidence"))
    return rows.withColumn("evidence", F.transform("evidence", lambda e: e - F.col("likeliest")))


def _points(weight: float):
    """Points of each office, in proportion to its probability; 0 for those that aren't in the record."""
    return F.zip_with("record", "evidence", lambda n, e: F.when(n > 0, n * F.exp(weight * e)).otherwise(0.0))


def _total(points):
    return F.aggregate(points, F.lit(0.0), lambda a, b: a + b)


def suggested_offices(queue: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(suggestions, accuracy) for the subawards of a review queue.

    Suggestions are one row per different subaward, with the office and the probability that it is
    right; both are NULL if the history names no office at all. Accuracy is one row: the number of
    history rows kept out of learning, the share that was suggested rightly, the share that naming
    the award's most frequent office gets right, and the weight of the model.
    """
    spark = history.sparkSession
    # Rows that differ only in traits are one subaward, described by the first of them.
    asked = queue.groupBy(SUBAWARD).agg(F.min(F.struct(*TRAITS)).alias("first")).select(*SUBAWARD, "first.*")
    known = history.where(F.col(OFFICE).isNotNull()).withColumnRenamed("contract_piid", "document_number").select(*SUBAWARD, *TRAITS, OFFICE).distinct()
    offices = [r[0] for r in known.select(OFFICE).distinct().orderBy(OFFICE).collect()]
    kinds = "n_held_out long, accuracy double, most_frequent_accuracy double, model_weight double"
    if not offices:
        nothing = asked.select(*SUBAWARD, F.lit(None).cast("string").alias("suggested_office"), F.lit(None).cast("double").alias("confidence"))
        return nothing, spark.createDataFrame([(0, None, None, None)], kinds)
    names = F.array(*[F.lit(o) for o in offices])
    labelled = with_features(known).withColumn("label", (F.array_position(names, F.col(OFFICE)) - 1).cast("double"))
    labelled = materialize(labelled.select(*SUBAWARD, "label", "features"), "labelled-subawards")

    def learned(rows: DataFrame) -> tuple[DataFrame, list[float], NaiveBayesModel]:
        # Every office takes part once without features, so that classes are the same in each model.
        blank = HashingTF(inputCol="t", outputCol="features", numFeatures=BUCKETS).transform(
            spark.createDataFrame([(float(i), ["none"]) for i in range(len(offices))], "label double, t array<string>"))
        model = NaiveBayes(modelType="multinomial", smoothing=SMOOTHING).fit(rows.select("label", "features").unionByName(blank.select("label", "features")))
        counts = {r.label: float(r["count"]) for r in rows.groupBy("label").count().collect()}
        return _award_records(rows, len(offices)), [counts.get(float(i), 0.0) for i in range(len(offices))], model

    train, test = held_out_split(labelled, SUBAWARD)
    weight, figures = 0.0, (0, None, None, None)
    if not train.isEmpty() and not test.isEmpty():
        tried = _scores(test, *learned(train))
        right = lambda w: F.get(_points(w), F.col("label").cast("int")) / _total(_points(w))
        best = lambda w: F.array_position(_points(w), F.array_max(_points(w))) - 1 == F.col("label")
        losses = [F.avg(-F.log(F.greatest(right(w), F.lit(1e-6)))).alias(f"loss{i}") for i, w in enumerate(WEIGHTS)]
        hits = [F.avg(best(w).cast("double")).alias(f"hit{i}") for i, w in enumerate(WEIGHTS)]
        row = tried.agg(F.count("*").alias("n"), *losses, *hits).first()
        chosen = int(np.argmin([round(row[f"loss{i}"], 9) for i in range(len(WEIGHTS))]))
        weight, figures = WEIGHTS[chosen], (row["n"], row[f"hit{chosen}"], row["hit0"], WEIGHTS[chosen])
    scored = _scores(with_features(asked), *learned(labelled)).withColumn("points", _points(weight))
    top, seen = F.array_max("points"), _total("record")
    # The office may be one that the award has not had so far.
    sure = top / _total("points") * F.when(F.col("own"), seen / (seen + 1)).otherwise(1.0)
    place = (F.array_position("points", top) - 1).cast("int")
    return scored.select(*SUBAWARD, F.get(names, place).alias("suggested_office"), sure.alias("confidence")), spark.createDataFrame([figures], kinds)
