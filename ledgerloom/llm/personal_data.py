"""Removal of personal data by how much words disclose.

Mail addresses, IP addresses, card numbers and phone numbers are found by form and are the
protected entities. Words in the same text can give an entity away: if a word hardly ever occurs
without a certain entity, whoever reads the word knows the entity. The corpus tells how
strongly: with ``p(e)`` the share of documents that hold entity ``e`` and ``p(e | w)`` the
share among documents that hold word ``w``, the word discloses

    log(p(e | w) / p(e)) / -log(p(e))

of the entity's information, at most 1. Words at or above a threshold are removed in the
documents that hold the entity; the entities themselves become the name of their kind. This
holds for every entity, also for one that a single document holds. Equal texts count once.

Everything runs as DataFrame expressions. Rows: a missing text is empty and has no spans;
repeated rows each get their own result. Positions count characters, the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import bounded_broadcast, text_key
from ledgerloom.session import materialize

# Possessive forms keep matching linear in the text. A match may start only where a run of its
# first characters starts or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LETTER = r"\p{L}\p{M}\p{N}"  # also digits: a number can tell as much as a name
WORDS = rf"[^{LETTER}]+"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) > 3) | (F.coalesce(part.try_cast("long"), F.lit(256)) > 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _spans(kind: str, text: Column, matches: Column, pattern: str) -> Column:
    """Positions of all matches: each starts where the text between matches and earlier matches end."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("value"))
    none = F.array().cast(SPANS)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(step["value"])).alias("end"), step["value"].alias("value"))
        return F.when(step["value"].isNull(), state).otherwise(
            F.struct(span["end"].alias("at"), F.when(_valid(kind, step["value"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
        )

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def with_entities(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, text, entities); entities are sorted by kind as in ``PATTERNS``, then by place."""
    out = documents.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    hints = {"email": "@", "ip": ".", "phone": "+"}
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if kind in hints:
            found = F.when(F.contains(F.col("text"), F.lit(hints[kind])), found).otherwise(F.array().cast("array<string>"))
        out = out.withColumn(f"_{kind}", found)
    spans = [_spans(kind, F.col("text"), F.col(f"_{kind}"), pattern) for kind, pattern in PATTERNS.items()]
    return out.select("doc_id", "text_key", "text", F.concat(*spans).alias("entities"))


def disclosing_words(found: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """(text_key, words): words to remove in each text that holds an entity they disclose."""
    copies = documents.groupBy(text_key().alias("text_key")).agg(F.count("*").alias("copies")).where("copies > 1")
    copies = materialize(copies, "equal-texts")
    total = documents.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    single = materialize(found.dropDuplicates(["text_key"]).select("text_key", F.array_distinct("entities.value").alias("values"), "text"), "texts-with-entities")
    each = single.select("text_key", F.explode("values").alias("entity"))
    entities = materialize(each.groupBy("entity").agg(F.count("*").alias("holders")), "entity-counts")
    # Each of n equal texts counts as 1/n, so that together they are one.
    texts = documents.select(text_key().alias("text_key"), "text").join(bounded_broadcast(copies), "text_key", "left")
    held = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), WORDS))).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    held = held.groupBy("word").agg(F.round(F.sum("part")).alias("documents"))
    # A word in more documents than this can't reach the threshold, even if it stood wherever the most frequent entity does.
    most = entities.agg(F.max("holders")).first()[0] or 0
    held = held.where(F.col("documents") <= 1 + most * (max(total, 1) / max(most, 1)) ** (1 - threshold))
    words = single.select("text_key", F.explode(F.array_distinct(F.split(F.lower("text"), WORDS))).alias("word")).where("word != ''")
    near = materialize(words.join(held, "word").join(each, "text_key"), "words-with-entities")
    pairs = near.groupBy("entity", "word").agg(F.count("*").alias("both"), F.max("documents").alias("documents"))
    share = F.col("holders") / F.lit(max(total, 1))
    told = F.log(F.col("both") / F.col("documents") / share) / -F.log(share)
    telling = pairs.join(entities, "entity").where((share < 1) & (told >= threshold))
    telling = bounded_broadcast(materialize(telling.select("entity", "word"), "telling-words"))
    return near.join(telling, ["entity", "word"]).groupBy("text_key").agg(F.array_sort(F.collect_set("word")).alias("words"))


def without_personal_data(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(doc_id, entities, spans, text): what was found by form, all spans with the disclosing words, and the clean text."""
    found = with_entities(documents)
    holders = materialize(found.where(F.size("entities") > 0), "entities")
    words = materialize(disclosing_words(holders, documents, threshold), "disclosing-words")
    marked = holders.join(words, "text_key", "left")
    # The words as this text writes them, so that no rule for capital letters has to find them again.
    written = F.filter(F.array_distinct(F.split("text", WORDS)), lambda word: F.array_contains("words", F.lower(word)))
    marked = marked.withColumn("written", written)
    pattern = F.concat(F.lit(f"(?<![{LETTER}])(?:"), F.array_join("written", "|"), F.lit(f")(?![{LETTER}])"))
    terms = F.when(F.size("written") > 0, _spans("term", F.col("text"), F.regexp_extract_all("text", pattern, F.lit(0)), pattern))
    # Words inside an entity go with it.
    terms = F.filter(terms, lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    marked = marked.withColumn("spans", F.concat("entities", F.coalesce(terms, F.array().cast(SPANS))))

    def cut(state: Column, span: Column) -> Column:
        name = F.when(span["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        kept = F.col("text").substr(state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["text"], kept, name).alias("text"))
        )

    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(
        by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
        lambda state: F.concat(state["text"], F.col("text").substr(state["at"] + 1, F.length("text"))),
    )
    changed = materialize(marked.select("doc_id", "text_key", "entities", "spans", clean.alias("clean")).dropDuplicates(["doc_id", "text_key"]), "clean-texts")
    all_rows = documents.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    empty = F.array().cast(SPANS)
    return all_rows.join(changed, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")), "left").select(
        F.col("_id").alias("doc_id"), F.coalesce("entities", empty).alias("entities"), F.coalesce("spans", empty).alias("spans"), F.coalesce("clean", "text").alias("text")
    )


def personal_data_spans(spark, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document of ``folder``."""
    found = without_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("entities.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"), F.col("text").alias("clean_text"))
