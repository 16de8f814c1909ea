"""Where awarded money goes: on to subawardees, to organizations in the end, and to offices over time.

Obligation lines that both extracts export, and repeated rows of the subaward file, count once.
Duplicates are removed on all columns and sums are mergeable, so a heavy award is reduced on
every partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import blank_to_null, strip_blanks
from ledgerloom.operators.aggregates import first_row_per_key, sum_or_zero
from ledgerloom.operators.joins import as_of_join, left_join
from ledgerloom.plans.awards import SOURCE_COLUMNS
from ledgerloom.sources.tables import SCHEMAS

OBLIGATION_COLUMNS = [c for c in SCHEMAS["obligations"].names if c not in SOURCE_COLUMNS]


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def award_local_passthrough(obligations: DataFrame, subaward_current: DataFrame) -> DataFrame:
    """Per award: money obligated, passed on in subawards, and passed on to subawardees at the place of work."""
    lines = obligations.select(OBLIGATION_COLUMNS).distinct()
    rows = subaward_current.distinct()
    local = F.col("subawardee_country_name") == F.col("subaward_pop_country_name")
    money = lines.select("document_number", F.col("obligated_amount").alias("obligated")).unionByName(
        rows.select("document_number", F.col("subaward_amount").alias("subawarded"), F.when(local, F.col("subaward_amount")).alias("local_subawarded")),
        allowMissingColumns=True,
    )
    sums = [sum_or_zero(c).alias(c) for c in ("obligated", "subawarded", "local_subawarded")]
    awards = money.where(F.col("document_number").isNotNull()).groupBy("document_number").agg(*sums)
    return awards.select("*", _share("subawarded", "obligated").alias("passed_share"), _share("local_subawarded", "obligated").alias("local_share"))


def organization_net_funding(obligations: DataFrame, subaward_current: DataFrame) -> DataFrame:
    """Per organization: obligations and subawards received, less subawards passed on. Unnamed ones are one group."""
    name = lambda c: F.lower(blank_to_null(c)).alias("organization")
    amount = F.col("subaward_amount")
    direct = obligations.select(OBLIGATION_COLUMNS).distinct().select(name("vendor_name"), F.col("obligated_amount").alias("obligated"))
    # Each subaward is read once and enters both the giver's and the receiver's sums.
    sides = F.array(F.struct(name("subawardee_name"), amount.alias("received"), F.lit(None).cast("double").alias("passed_on")),
                    F.struct(name("vendor_name"), F.lit(None).cast("double").alias("received"), amount.alias("passed_on")))
    moved = subaward_current.distinct().select(F.inline(sides))
    both = direct.unionByName(moved, allowMissingColumns=True)
    sums = both.groupBy("organization").agg(*[sum_or_zero(c).alias(c) for c in ("obligated", "received", "passed_on")])
    return sums.withColumn("net_funding", F.round(F.col("obligated") + F.col("received") - F.col("passed_on"), 2))


def unnumbered_obligation_recovery(obligations: DataFrame) -> DataFrame:
    """Obligation lines without an award number, with the award of the lines that share their vendor and description."""
    text = lambda c: F.when(strip_blanks(c) != "", F.lower(strip_blanks(c)))
    number = F.when(strip_blanks("document_number") != "", F.upper(strip_blanks("document_number")))
    lines = obligations.select("row_no", *OBLIGATION_COLUMNS, number.alias("_number"), text("vendor_name").alias("_vendor"), text("obligation_header_description").alias("_about"))
    named = lines.where("_number IS NOT NULL AND _vendor IS NOT NULL AND _about IS NOT NULL")
    named = named.groupBy("_vendor", "_about").agg(F.count_distinct("_number").alias("n_candidates"), F.min("_number").alias("_only"))
    missing = lines.where("_number IS NULL").groupBy(*OBLIGATION_COLUMNS, "_vendor", "_about").agg(F.min("row_no").alias("row_no"))
    found = missing.join(named, ["_vendor", "_about"], "left")
    return found.select(
        "row_no", "vendor_name", "obligation_header_description", "original_fy", "obligated_amount",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.when(F.col("n_candidates") == 1, F.col("_only")).alias("document_number"),
    )


def office_subawards_as_of(subaward_current: DataFrame, award_reference_runs: DataFrame) -> DataFrame:
    """Subawards per fiscal year and office, by the award reference that was valid on each subaward's date."""
    values = ["gh_office", "multiple_gh_offices"]
    reference = first_row_per_key(award_reference_runs, ["document_number", "run_date"], ["row_no"]).select("document_number", "run_date", *values)
    dated = as_of_join(subaward_current.distinct(), reference, ["document_number"], "subaward_action_date", "run_date", values, names=["_office", "_several"])
    day = F.col("subaward_action_date")
    year = (F.year(day) + F.when(F.month(day) >= 10, 1).otherwise(0)).alias("fiscal_year")
    rows = dated.select(year, F.col("_office").alias("gh_office"), F.col("_several").alias("multiple_gh_offices"), "subaward_amount")
    return rows.groupBy("fiscal_year", *values).agg(F.count("*").alias("n_subawards"), sum_or_zero("subaward_amount").alias("subaward_amount"))
