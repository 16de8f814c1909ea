"""One entity id per organization across vendor, subawardee and partner names.

Names are one entity when they agree in the *form*: lower case, accents folded, '&' read as
'and', punctuation dropped, white space collapsed, legal-form words such as 'Inc.' or 'Ltd'
removed, and the words sorted (so 'Hope Zenmo Care' and 'Zenmo Hope Care' meet).

A form is taken for a misspelling of another when one slip in one long word turns it into
the other, and the other occurs at least ``SLIP_RATIO`` times as often. The ratio keeps apart
organizations whose names merely look alike, because both of those are in regular use. Forms
meet by the text that a slip leaves unchanged, so no pair of names is ever enumerated.

The entity id is a stable hash of the form, and the entity name is its most frequent
spelling (ties by code point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

# Accented Latin letters and their plain forms, position by position.
ACCENTED = "àáâãäåāçćčèéêëēęěìíîïīñńňòóôõöøōùúûüūýÿšžł"
PLAIN = "aaaaaaaccceeeeeeeiiiiinnnooooooouuuuuyyszl"

# Words that only state a legal form and do not tell organizations apart.
LEGAL_FORMS = ["inc", "incorporated", "llc", "ltd", "limited", "co", "corp", "corporation", "company", "plc", "the"]

# Placeholder text that names no organization.
PLACEHOLDERS = ["na", "n a", "tbd", "none", "unknown", "to be determined"]

# How much more frequent a form has to be for its neighbour to count as a misspelling of it.
SLIP_RATIO = 100

# Shorter words, and words with digits, are taken as written: there one letter often tells names apart.
SLIP_LETTERS = 6


def canonical_name(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    text = F.translate(F.lower(c), ACCENTED, PLAIN)
    text = F.regexp_replace(text, r"\p{M}+", "")  # accents that are characters of their own
    text = F.regexp_replace(text, "&", " and ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N} ]+", " ")
    words = F.filter(F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " "), lambda w: (w != "") & ~w.isin(LEGAL_FORMS))
    return F.array_join(words, " ")


def sorted_words(canonical: Column) -> Column:
    return F.array_join(F.array_sort(F.split(canonical, " ")), " ")


def name_occurrences(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack (source, name) from ``{source: single-column DataFrame of names}``."""
    parts = [df.select(F.lit(src).alias("source"), F.col(df.columns[0]).alias("name")) for src, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("name").isNotNull())


def _long_words(forms: DataFrame) -> DataFrame:
    """(entity, n, word, rest) for each word of ``forms`` that may hold a slip; ``rest`` is the form without it."""
    words = F.split("entity", " ")
    return (
        forms.select("entity", "n", F.posexplode(words).alias("at", "word"))
        .where(F.col("word").rlike(rf"^\p{{L}}{{{SLIP_LETTERS},}}$"))
        .select("entity", "n", "word", F.array_join(F.filter(words, lambda w, i: i != F.col("at")), " ").alias("rest"))
    )


def misspellings(forms: DataFrame, ratio: int = SLIP_RATIO) -> DataFrame:
    """(entity, meant) for each form of ``forms`` (entity, n) that is a misspelling of a frequent one.

    A slip is a letter too many, a letter missing, a wrong letter or two neighbouring letters
    swapped. The first letter of a word is taken as written, for it is hardly ever wrong. Of several possible forms the most frequent one is meant (ties by code point).
    A form that is a misspelling itself is never meant.
    """
    word, places = F.col("word"), F.sequence(F.lit(2), F.length("word"))
    before, after = (lambda i: F.substr(word, F.lit(1), i - 1)), (lambda i: F.substr(word, i + 1))
    plain = F.array(F.concat(F.lit("="), word))
    shorter = F.transform(places, lambda i: F.concat(before(i), after(i)))
    masked = F.transform(places, lambda i: F.concat(before(i), F.lit("*"), after(i)))
    swapped = F.transform(
        F.slice(places, F.lit(1), F.length("word") - 2),
        lambda i: F.concat(F.lit("="), before(i), F.substr(word, i + 1, F.lit(1)), F.substr(word, i, F.lit(1)), F.substr(word, i + 2)),
    )
    too_many = F.transform(shorter, lambda w: F.concat(F.lit("="), w))
    lacking = F.transform(shorter, lambda w: F.concat(F.lit("+"), w))
    # What is written meets what is meant in: a whole word, a word that lacks a letter, or one with a masked letter.
    written = F.concat(too_many, swapped, F.array(F.concat(F.lit("+"), word)), masked)
    meant = F.concat(plain, lacking, masked)

    frequent = _long_words(forms.where(F.col("n") >= ratio)).select("rest", F.explode(F.array_distinct(meant)).alias("key"), "entity", "n")
    # The smallest struct is the most frequent form; one row per key, so the join can't fan out.
    frequent = frequent.groupBy("rest", "key").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("entity").alias("meant"))).alias("top"))
    asked = _long_words(forms).select("rest", F.explode(F.array_distinct(written)).alias("key"), "entity", "n")
    found = (
        asked.join(frequent, ["rest", "key"])
        .where(-F.col("top.k") >= F.col("n") * ratio)
        .groupBy("entity").agg(F.min("top").alias("top")).select("entity", "top.meant")
    )
    found = materialize(found, "misspellings")
    return found.join(found.select(F.col("entity").alias("meant")), "meant", "left_anti").select("entity", "meant")


def resolve_entities(occurrences: DataFrame) -> DataFrame:
    """Entity per distinct name: (name, canonical_name, entity_id, entity_name, n_sources, n_rows)."""
    names = (
        occurrences.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source").alias("n_sources"))
        .withColumn("canonical_name", canonical_name("name"))
        # A name without any letter or digit, or of legal forms only, stands for itself.
        .withColumn("canonical_name", F.when(F.col("canonical_name") == "", F.lower(F.trim("name"))).otherwise(F.col("canonical_name")))
        .where((F.col("canonical_name") != "") & ~F.col("canonical_name").isin(PLACEHOLDERS))
        .withColumn("entity", sorted_words(F.col("canonical_name")))
    )
    names = materialize(names, "names")
    meant = misspellings(names.groupBy("entity").agg(F.sum("n_rows").alias("n")))
    names = names.join(meant, "entity", "left").withColumn("entity", F.coalesce("meant", "entity")).drop("meant")
    # Most frequent spelling, ties by code point: a mergeable min, so a large entity is
    # reduced map-side rather than sorted in one task.
    best = names.groupBy("entity").agg(F.min(F.struct((-F.col("n_rows")).alias("k"), F.col("name"))).alias("__b")).select(
        "entity", F.col("__b.name").alias("entity_name")
    )
    entity_id = F.concat(F.lit("E"), F.lpad(F.hex(F.xxhash64("entity")), 16, "0"))
    return names.join(best, "entity").select("name", "canonical_name", entity_id.alias("entity_id"), "entity_name", "n_sources", "n_rows")


def vendor_entity_resolution(
    obligations: DataFrame, award_register: DataFrame, subaward_history: DataFrame, subaward_current: DataFrame,
    partner_types: DataFrame, budget_lines: DataFrame, plan_lines: DataFrame,
) -> DataFrame:
    sources = {
        "obligations.vendor_name": obligations.select("vendor_name"),
        "award_register.vendor_name": award_register.select("vendor_name"),
        "subaward_history.vendor_name": subaward_history.select("vendor_name"),
        "subaward_history.subawardee_name": subaward_history.select("subawardee_name"),
        "subaward_current.vendor_name": subaward_current.select("vendor_name"),
        "subaward_current.subawardee_name": subaward_current.select("subawardee_name"),
        "partner_types.partner_name": partner_types.select("partner_name"),
        "budget_lines.partner_name": budget_lines.select("partner_name"),
        "plan_lines.prime_partner": plan_lines.select("prime_partner"),
    }
    return resolve_entities(name_occurrences(sources))
