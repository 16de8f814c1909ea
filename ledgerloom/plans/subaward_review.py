"""The review of new subawards, from the exported file to the decisions written back.

1. ``prepared_subawards`` completes an exported file with what is known about each award.
2. ``review_queues`` lists what reviewers have to look at: subawards and awards that the
   history has not seen.
3. ``known_subawards_in_queue`` tells them which of these the history holds after all, in
   another spelling or with a country missing.
4. ``history_with_decisions`` records the offices that they chose, so that the next run leaves
   those subawards out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import strip_blanks
from ledgerloom.operators.joins import anti_join, left_join, wildcard_semi_join
from ledgerloom.plans import subawards
from ledgerloom.sources.tables import SCHEMAS

# What the preparation takes from the award reference table; the export has the other columns.
REFERENCE_COLUMNS = ["cor_aor_name", "managing_organization", "obligation_header_description", "vendor_name", "multiple_gh_offices"]
IDENTITY = ["document_number", "subaward_number", "subawardee_name", "subawardee_country_name", "subaward_pop_country_name"]
COUNTRIES = IDENTITY[3:]
OFFICE = "cto_aor_person_id_pa_office"
HISTORY_COLUMNS = [
    "contract_piid", "vendor_name", "subaward_number", "subaward_amount", "subaward_action_date", "subawardee_name",
    "subawardee_country_name", "subaward_pop_country_name", "subaward_description", OFFICE,
]
HISTORY_SCHEMA = T.StructType([SCHEMAS["subaward_history"][c] for c in HISTORY_COLUMNS])


def prepared_subawards(export: DataFrame, award_reference: DataFrame) -> DataFrame:
    """Every exported row with its award's officer, organization, description, vendor and office flag.

    Awards that the reference lacks keep their rows, with these columns missing.
    """
    own = [c for c in SCHEMAS["subaward_current"].names if c not in REFERENCE_COLUMNS]
    known = award_reference.select("document_number", *REFERENCE_COLUMNS)
    return left_join(export.select(own), known, ["document_number"]).select(SCHEMAS["subaward_current"].names)


def review_queues(current: DataFrame, history: DataFrame, run_date: str) -> tuple[DataFrame, DataFrame]:
    """(new subawards, new awards) of a file, each as its own report."""
    return subawards.new_subawards(current, history), subawards.new_awards(current, history, run_date)


def joint_queue(new_subawards: DataFrame, new_awards: DataFrame) -> DataFrame:
    """Both queues in one table; ``queue`` says which one a row belongs to."""
    both = new_subawards.withColumn("queue", F.lit("subaward")).unionByName(
        new_awards.drop("date_added").withColumn("queue", F.lit("award")), allowMissingColumns=True
    )
    return both.select("queue", *subawards.NEW_SUBAWARD_COLUMNS, "latest_obligation_fy")


def _same_name(column: str):
    """Form in which two spellings of a name agree: without white space around it, in lower case."""
    return F.lower(strip_blanks(column)).alias(column)


def known_subawards_in_queue(current: DataFrame, history: DataFrame) -> DataFrame:
    """Queued subawards that the history holds for the same award, spelled otherwise or without a country."""
    queue = subawards.unseen_subawards(current, history).groupBy(IDENTITY).agg(F.count("*").alias("n_queue_rows"))
    spelled = queue.select("*", *(_same_name(c).alias(f"_{c}") for c in IDENTITY[1:]))
    held = history.select(F.col("contract_piid").alias("document_number"), *(_same_name(c).alias(f"_{c}") for c in IDENTITY[1:]))
    found = wildcard_semi_join(spelled, held, ["document_number", *(f"_{c}" for c in IDENTITY[1:3])], [f"_{c}" for c in COUNTRIES])
    return found.select(*IDENTITY, "n_queue_rows")


def decisions(reviewed: DataFrame) -> DataFrame:
    """Reviewed queue rows with a ``designated_office``, as history rows; each different one once."""
    own = {"contract_piid": F.col("document_number"), OFFICE: F.col("designated_office")}
    return reviewed.select([own.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS]).distinct()


def history_with_decisions(history: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The history with one more row for every different decision that it lacks; its own rows stay as they are."""
    kept = history.select(HISTORY_COLUMNS)
    return kept.unionByName(anti_join(decisions(reviewed), kept.distinct(), HISTORY_COLUMNS))
