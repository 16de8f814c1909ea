"""Secret scanning: long tokens are found by form, a random forest removes false positives.

Every run of at least 16 letters, digits and ``+/_-`` is a candidate, and so is every value, of
any length and characters, that a name with a credential word is set to. The forest sees its
length, its mix of characters and the transitions between their kinds, how much of it is
made of letter groups that are common in the corpus's own words (dictionary coverage), words
just before it that announce credentials, and words in the document's path that announce
examples or settings. It learns from labelled findings.

Everything runs as DataFrame expressions and Spark ML. Rows: missing and empty texts have no
candidates, a missing path has no hints, repeated rows each give their own findings. Labelled
findings without a label are ignored; if they lack one of the two classes, all candidates get
the share of secrets among them as their probability.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
CREDENTIAL_WORDS = r"(?i)(key|token|secret|passw|pwd|auth|api|credential|bearer)"
# A name is looked at once, from its start. The match ends where the value ends; quotes stay outside.
_SET_TO = r"[\w.-]++[\"']?\s*+[=:]++>?[\x20\t]*+(?:(?:bearer|basic)\x20++)?+"
ASSIGNED = rf"(?<![\w.-])(?=[\w.-]*?{CREDENTIAL_WORDS[4:]}){_SET_TO}(?:([\"'])(?!\2)[^\n]+?(?<!\\)(?=\2)|[\"']?[^\s\"']\S*+)"
PATH_WORDS = r"(?i)(test|example|sample|mock|doc)", r"(?i)(conf|env|settings|deploy|secret)"
BEFORE = 30  # characters before a candidate that are looked at
FIT_ROWS = 20_000  # labelled findings that the forest learns from, at most about
DICTIONARY = 1_000  # letter groups


def _letter_groups(text: Column) -> Column:
    """All runs of three neighbouring characters in lower case."""
    low = F.lower(text)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: low.substr(i, F.lit(3)))


def _matches(documents: DataFrame, pattern: str) -> DataFrame:
    """(doc_id, path, start, value, before) of every match."""
    source = F.col("source").cast("string") if "source" in documents.columns else F.lit(None).cast("string")
    found = documents.select("doc_id", source.alias("path"), "text", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"))
    parts = found.where(F.size("values") > 0).withColumn("gaps", F.split("text", pattern, -1))
    each = parts.select("doc_id", "path", "gaps", "values", F.posexplode("values").alias("i", "value"))
    length = lambda texts, n: F.aggregate(F.slice(texts, F.lit(1), n), F.lit(0), lambda a, x: a + F.length(x))
    return each.select(
        "doc_id", "path", (length("gaps", F.col("i") + 1) + length("values", F.col("i"))).alias("start"), "value",
        F.right(F.get("gaps", "i"), F.lit(BEFORE)).alias("before"),
    )


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, path, start, value, before) of every candidate; ``source`` is the path."""
    name = F.regexp_extract("value", rf"(?i)^{_SET_TO}[\"']?", 0)
    value = F.col("value").substr(F.length(name) + 1, F.length("value"))
    assigned = _matches(documents, f"(?i){ASSIGNED}").select(
        "doc_id", "path", (F.col("start") + F.length(name)).alias("start"), value.alias("value"), F.right(F.concat("before", name), F.lit(BEFORE)).alias("before")
    )
    # Long tokens that a name is set to are matches of the first form already.
    return _matches(documents, CANDIDATE).unionByName(assigned.where(~F.col("value").rlike(f"^{CANDIDATE}$")))


def common_letter_groups(documents: DataFrame) -> list[str]:
    """The ``DICTIONARY`` most common letter groups in the corpus's words."""
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(3, 15))
    groups = words.groupBy("word").count().select("count", F.explode(_letter_groups(F.col("word"))).alias("letters"))
    top = groups.groupBy("letters").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "letters").limit(DICTIONARY)
    return [row["letters"] for row in top.collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the vector ``features``."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    groups = _letter_groups(value)
    covered = F.size(F.array_intersect(groups, F.lit(dictionary).cast("array<string>"))) / F.size(F.array_distinct(groups))
    hint = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    columns = [
        size, share("[0-9]"), share("[A-Z]"), share("[a-z]"), F.size(F.array_distinct(F.split(value, ""))) / size,
        share("[A-Za-z](?=[0-9])"), share("[0-9](?=[A-Za-z])"), share("[a-z](?=[A-Z])"), share("(?i)[aeiou](?=[^aeiou0-9])"), covered,
        hint("before", CREDENTIAL_WORDS), hint("before", r"[=:]\s*[\"']?$"), *(hint("path", words) for words in PATH_WORDS),
    ]
    return found.withColumn("features", array_to_vector(F.array(*(c.cast("double") for c in columns))))


def scan_secrets(documents: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, path, start, value, before, probability, is_secret) of every candidate in the documents.

    ``labelled`` holds earlier findings as (value, before, path, is_secret).
    """
    rows = materialize(labelled.where("value IS NOT NULL AND is_secret IS NOT NULL").select("value", "before", "path", F.col("is_secret").cast("double").alias("label")), "labelled-findings")
    found = materialize(candidates(documents), "candidates")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        chance = F.lit(float(max(totals, default=0.0)))
        return found.select("*", chance.alias("probability"), (chance >= threshold).alias("is_secret"))
    dictionary = common_letter_groups(documents)
    draw = F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < 1_000_000 * FIT_ROWS / sum(totals.values())
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=1).fit(materialize(with_features(rows.where(draw), dictionary).select("features", "label"), "finding-features"))
    scored = forest.transform(with_features(found, dictionary)).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("doc_id", "path", "start", "value", "before", F.col("chance").alias("probability"), (F.col("chance") >= threshold).alias("is_secret"))
