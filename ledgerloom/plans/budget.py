"""Budget (COP) matrix reports.

Flow: the budget extract loses its report footer, gains unit attributes, the TBD flag
and the partner type, and the special-area amounts are summarized per mechanism as a
list of areas with positive funding. The enriched matrix is then rolled up to one row
per mechanism description with its funding per cycle and partner, and a final partner
type decided by a short rule list.

Lookups are joined with NULL-matching keys and every match gives its own row, as the
published matrix does; ``lookup_key_conflicts`` and ``partner_type_conflicts`` show
which keys multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import case_rules, contains_text, positive
from ledgerloom.operators.aggregates import count_distinct_with_null, sorted_distinct_text, strict_sum, sum_or_zero
from ledgerloom.operators.columns import drop_columns, drop_range, relocate, select_columns, select_range, sort_rows
from ledgerloom.operators.joins import anti_join, left_join, null_safe_join
from ledgerloom.operators.reshape import unpivot_with_position
from ledgerloom.sources.tables import AREA_COLUMNS, SCHEMAS

# Planning cycle text of the report footer row at the bottom of every budget export.
FOOTER_CYCLE = "Office of U.S. Foreign Assistance Resources"

# Display labels of the special program-area columns, in column order.
AREA_LABELS = ["AGYW", "GBV", "Gender equality", "MSM and TG key pops", "SW key pops", "CIRC", "SE"]

PARTNER_KEYS = ["operating_unit", "planning_cycle", "mechanism_id", "funding_agency", "partner_name"]

PARTNER_VIEW_COLUMNS = [
    "line_id", "planning_cycle", "operating_unit", "ou_type", "ou_designation", "funding_agency", "mechanism_id",
    "mechanism_name", "prime_partner_duns", "partner_name", "partner_org_type", "is_indigenous_partner",
    "record_type", "funding_category", "total_planned_funding", "tbd_flag", "partner_type_from_mech_file",
]

# What describes a mechanism, as it follows the agency in the published tables.
MECHANISM_COLUMNS = [
    "mechanism_id", "mechanism_areas", "mechanism_name", "award_number", "prime_partner_duns", "partner_name",
    "partner_org_type", "is_indigenous_partner",
]


def without_footer(budget_lines: DataFrame) -> DataFrame:
    """Budget lines with the report footer (and lines with no planning cycle) removed."""
    cycle = F.col("planning_cycle")
    return budget_lines.where(cycle.isNotNull() & (cycle != FOOTER_CYCLE))


def tbd_flag():
    """Partner not yet named: partner 'TBD' on an implementing-mechanism line (three-valued AND)."""
    return (F.col("partner_name") == "TBD") & (F.col("record_type") == "Implementing Mechanism")


def enriched_lines(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    """Footer-free lines with unit attributes, TBD flag and the partner type (every match a row)."""
    lines = without_footer(budget_lines)
    units = operating_units.select("operating_unit", "ou_type", "ou_designation")
    types = partner_types.select(*PARTNER_KEYS, "partner_type").distinct()
    out = left_join(lines, units, ["operating_unit"])
    out = left_join(out, types, PARTNER_KEYS)
    return out.withColumn("tbd_flag", tbd_flag()).withColumnRenamed("partner_type", "partner_type_from_mech_file")


def budget_partner_view(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    return enriched_lines(budget_lines, operating_units, partner_types).select(*PARTNER_VIEW_COLUMNS)


def budget_area_long(budget_lines: DataFrame) -> DataFrame:
    """Area amounts in long form: seven rows per line, missing amounts kept."""
    long = unpivot_with_position(
        without_footer(budget_lines), ["line_id", "mechanism_id", "planning_cycle"], AREA_COLUMNS, AREA_LABELS,
        name="area", value="amount", position="position",
    )
    return long.select("line_id", "mechanism_id", "planning_cycle", "area", "position", "amount")


def mechanism_areas(budget_lines: DataFrame) -> DataFrame:
    """Per mechanism, the areas with a positive amount on any line, in first-seen order."""
    long = budget_area_long(budget_lines).where(positive("amount"))
    firsts = long.groupBy("mechanism_id", "area").agg(F.min(F.struct("line_id", "position")).alias("o"))
    # At most seven labels per mechanism are gathered, so the list is bounded.
    grouped = firsts.groupBy("mechanism_id").agg(F.sort_array(F.collect_list(F.struct("o", "area"))).alias("items"))
    return grouped.select("mechanism_id", F.array_join(F.transform("items", lambda e: e["area"]), "; ").alias("mechanism_areas"))


def matrix_with_partner_type(
    budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame
) -> DataFrame:
    """The published matrix columns in their order, followed by the partner type.

    Only the declared columns of the budget lines are taken, so the ranges below hold the
    same columns whatever else an extract carries.
    """
    declared = select_columns(budget_lines, SCHEMAS["budget_lines"].names)
    lines = enriched_lines(declared, operating_units, partner_types)
    matrix = left_join(lines, mechanism_areas(budget_lines), ["mechanism_id"])
    matrix = relocate(matrix, ["ou_type", "ou_designation"], after="operating_unit")
    matrix = relocate(matrix, MECHANISM_COLUMNS, after="funding_agency")
    matrix = relocate(matrix, ["partner_type_from_mech_file"], after="tbd_flag")
    return drop_range(matrix, "circ", "se")


def budget_matrix(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    """Enriched budget matrix as published: unit attributes, area list and TBD flag, no CIRC/SE."""
    return select_range(matrix_with_partner_type(budget_lines, operating_units, partner_types), "line_id", "tbd_flag")


def partner_type_final():
    """Final partner type of a mechanism row; other looked-up types are not passed through."""
    record, partner, looked_up = F.col("record_type"), F.col("partner_name"), F.col("partner_type_from_mech_file")
    return case_rules(
        [
            (record == "Management and Operations", "N/A (Management and Operations)"),
            (partner.isNull() & (record == "Implementing Mechanism"), "Check"),
            (looked_up == "TBD Local", "TBD - Expected Local NGO"),
            (looked_up == "TBD", "TBD - Unknown"),
        ],
        default=None,
    ).cast("string")


def mechanism_rollup(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    """One row per distinct mechanism description with funding per (cycle, mechanism, partner)."""
    matrix = matrix_with_partner_type(budget_lines, operating_units, partner_types)
    funding_keys = ["planning_cycle", "mechanism_id", "partner_name"]
    funding = matrix.groupBy(*funding_keys).agg(strict_sum("total_planned_funding").alias("total_planned_funding"))
    descriptions = drop_columns(drop_range(matrix, "initiative", "total_planned_funding"), ["line_id"]).distinct()
    rolled = null_safe_join(descriptions, funding, funding_keys, "left")
    rolled = relocate(rolled, ["total_planned_funding"], before="partner_type_from_mech_file")
    return rolled.withColumn("partner_type_final", partner_type_final())


def mechanism_rollup_sorted(rollup: DataFrame) -> DataFrame:
    """Publication order of the mechanisms table."""
    return sort_rows(rollup, ["operating_unit", "planning_cycle", "mechanism_id"])


def tbd_mechanisms_by_cycle(rollup: DataFrame, excluded_cycle: str = "2021 COP", agency: str = "USAID") -> DataFrame:
    """Distinct funded TBD mechanisms of the agency per planning cycle."""
    cycle = F.col("planning_cycle")
    picked = rollup.where(
        F.coalesce(F.col("tbd_flag"), F.lit(False))
        & cycle.isNotNull()
        & (cycle != excluded_cycle)
        & F.coalesce(F.col("total_planned_funding") > 0, F.lit(False))
        & contains_text("funding_agency", agency)
    )
    return picked.groupBy("planning_cycle").agg(count_distinct_with_null("mechanism_id").alias("n"))


def budget_duns_profile(budget_lines: DataFrame) -> DataFrame:
    return without_footer(budget_lines).groupBy("prime_partner_duns").agg(F.count(F.lit(1)).alias("n"))


def budget_funding_category_profile(budget_lines: DataFrame) -> DataFrame:
    return without_footer(budget_lines).groupBy("funding_category").agg(F.count(F.lit(1)).alias("n"))


def partner_type_conflicts(partner_types: DataFrame) -> DataFrame:
    """Partner-type lookup keys that carry more than one type."""
    grouped = partner_types.groupBy(*PARTNER_KEYS).agg(
        count_distinct_with_null("partner_type").alias("n_types"),
        sorted_distinct_text("partner_type", "; ").alias("partner_types_seen"),
    )
    return grouped.where(F.col("n_types") > 1)


def budget_unknown_units(budget_lines: DataFrame, operating_units: DataFrame) -> DataFrame:
    """Units named on budget lines that the unit lookup does not know."""
    unknown = anti_join(without_footer(budget_lines), operating_units.select("operating_unit").distinct(), ["operating_unit"])
    return unknown.groupBy("operating_unit").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("total_planned_funding").alias("planned_funding")
    )


def budget_funding_by_unit_cycle(budget_lines: DataFrame) -> DataFrame:
    """Planned funding and pipeline per unit, cycle and agency, with line counts."""
    return without_footer(budget_lines).groupBy("operating_unit", "planning_cycle", "funding_agency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("total_planned_funding").isNull(), 1)).alias("n_missing"),
        sum_or_zero("total_planned_funding").alias("planned_funding"),
        sum_or_zero("applied_pipeline_amount").alias("pipeline"),
    )


def local_funding_share(budget_lines: DataFrame, partner_types: DataFrame, local_type: str = "Local") -> DataFrame:
    """Share of planned funding whose mechanism's partner type is local, per cycle and unit."""
    local_keys = (
        partner_types.where(F.col("partner_type") == local_type).select(*PARTNER_KEYS).distinct()
        .withColumn("__local", F.lit(True))
    )
    lines = left_join(without_footer(budget_lines), local_keys, PARTNER_KEYS)
    grouped = lines.groupBy("planning_cycle", "operating_unit").agg(
        sum_or_zero("total_planned_funding").alias("total_funding"),
        sum_or_zero(F.when(F.col("__local"), F.col("total_planned_funding"))).alias("local_funding"),
    )
    share = F.when(F.col("total_funding") != 0, F.col("local_funding") / F.col("total_funding"))
    return grouped.withColumn("local_share", share)


def mechanism_partner_transitions(budget_lines: DataFrame) -> DataFrame:
    """Mechanisms whose partner set changes between consecutive cycles in which they have lines."""
    from pyspark.sql import Window

    lines = without_footer(budget_lines).where(F.col("mechanism_id").isNotNull())
    # One row per (mechanism, cycle); the list holds that cycle's distinct partner names.
    sets = lines.groupBy("mechanism_id", "planning_cycle").agg(
        F.sort_array(F.collect_set("partner_name")).alias("partners")
    )
    # The window sees one row per cycle of a mechanism, a handful at most.
    w = Window.partitionBy("mechanism_id").orderBy("planning_cycle")
    paired = sets.select(
        "mechanism_id",
        F.lag("planning_cycle").over(w).alias("from_cycle"),
        F.col("planning_cycle").alias("to_cycle"),
        F.lag("partners").over(w).alias("from_partners"),
        F.col("partners").alias("to_partners"),
    )
    changed = paired.where(F.col("from_cycle").isNotNull() & (F.col("from_partners") != F.col("to_partners")))
    return changed.select(
        "mechanism_id", "from_cycle", "to_cycle",
        F.array_join("from_partners", "; ").alias("from_partners"),
        F.array_join("to_partners", "; ").alias("to_partners"),
    )


def mechanism_area_funding(budget_lines: DataFrame) -> DataFrame:
    """Planned amount per mechanism and special program area, with how many lines carry it.

    Seven rows per mechanism (one per area column, in column order). ``total_amount``
    sums the non-missing amounts and is NULL when the mechanism never reports the area;
    ``n_positive`` counts lines with a positive amount, the test behind the area list.
    """
    long = budget_area_long(budget_lines)
    return long.groupBy("mechanism_id", "area", "position").agg(
        F.count("amount").alias("n_lines"),
        F.count(F.when(positive("amount"), 1)).alias("n_positive"),
        F.sum("amount").alias("total_amount"),
    )
