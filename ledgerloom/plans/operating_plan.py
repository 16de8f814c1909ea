"""Operating-plan (OP) reports and the mechanism status tracker.

Flow: the current plan is paired with the approved plan line by line, footers are
dropped, the IM number text is parsed and placeholder award numbers are blanked. The
plan lines are then enriched with the cross-bureau list, area owners, the two status
trackers and award vendors, and one final mechanism status is resolved from three
tracker answers by an ordered rule list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    blank_to_null,
    case_rules,
    contains_any,
    contains_text,
    equals_text,
    in_list,
    is_true,
    null_if_in,
    regex_detect,
)
from ledgerloom.functions.parsing import int_parse_problem, parse_int_lenient
from ledgerloom.operators.aggregates import sum_or_zero
from ledgerloom.operators.joins import anti_join, gated_left_join, left_join, null_safe_join
from ledgerloom.operators.windows import flag_duplicate_keys
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.sources.workbooks import cast_to_schema, cell_range, named_by_own_header, parse_cell_ref

# Operating-unit text of the footer row that closes each plan version.
FOOTER_UNIT = "Office of U.S. Foreign Assistance Resources"

# Columns that identify a plan line in both versions (IM number as raw text).
PLAN_KEYS = [
    "operating_unit", "spsd_area", "account", "usaid_bureau", "im_number", "implementing_mechanism",
    "award_number", "prime_partner", "metrics",
]

# Award-number placeholders that mean "no award".
NO_AWARD_VALUES = ["N/A", "Not Applicable"]

# Non-answers to the tracker question about needed headquarters support.
NON_ANSWERS = [
    "N/A", "NA", "n/a this award is on hold until further notice due to the non-permissive operating environment",
    "Not at the moment",
]

TBD_AWARD = "TBD"
TBD_BY_STATUS = "Award Number not blank, marked as TBD"
STAFFING = "USAID Staffing/Operations"
# Mechanism names that denote USAID staffing or operations rather than a program.
STAFFING_NAME_PARTS = [
    "Foreign Service Limited", "Personal Services Contractor", "STAR", "TAMS", "Administration and Oversight",
]

HP_COLUMNS = [
    "operating_unit", "account", "im_number", "staffing_or_operations", "spsd_area", "mechanism_status_all_hp",
    "staff_signed_all_hp", "mechanism_status_all_hp_2020_2022",
]
TBD_COLUMNS = [
    "im_number", "account", "mechanism_status_apr2023", "signed_off_by_mission", "hq_support_needed",
    "additional_comments",
]
VERSION_COLUMNS = [
    "operating_unit", "spsd_area", "account", "usaid_bureau", "im_number", "implementing_mechanism", "im_narrative",
    "award_number", "prime_partner", "op_current", "op_approved",
]
ENRICHED_COLUMNS = [
    "usaid_bureau", "operating_unit", "spsd_area", "managing_gh_entity", "cross_bureau_im", "account", "im_number",
    "implementing_mechanism", "im_narrative", "award_number", "prime_partner", "staffing_or_operations",
    "mechanism_status_all_hp", "staff_signed_all_hp", "mechanism_status_all_hp_2020_2022",
    "mechanism_status_apr2023", "signed_off_by_mission", "hq_support_needed", "additional_comments", "op_current",
    "op_approved", "tbd_flag", "award_vendor_name",
]
TRACKER_COLUMNS = [
    "im_number", "operating_unit", "account", "spsd_area", "implementing_mechanism", "award_number",
    "mechanism_status_all_hp", "mechanism_status_all_hp_2020_2022", "mechanism_status_apr2023", "tbd_flag",
    "award_vendor_name", "op_current", "op_approved", "status_final",
]


def not_footer(unit: str = "operating_unit"):
    return F.col(unit).isNotNull() & (F.col(unit) != FOOTER_UNIT)


def plan_version(plan_lines: DataFrame, version: str) -> DataFrame:
    return plan_lines.where(F.col("version") == version)


def plan_versions(plan_lines: DataFrame) -> DataFrame:
    """Current plan lines with the approved amount beside them (approved-only lines are lost)."""
    current = plan_version(plan_lines, "current").select(*PLAN_KEYS, "im_narrative", F.col("amount").alias("op_current"))
    approved = plan_version(plan_lines, "approved").select(*PLAN_KEYS, F.col("amount").alias("op_approved"))
    paired = left_join(current, approved, PLAN_KEYS).where(not_footer())
    return paired.select(
        "operating_unit", "spsd_area", "account", "usaid_bureau",
        parse_int_lenient("im_number").alias("im_number"),
        "implementing_mechanism", "im_narrative",
        null_if_in("award_number", NO_AWARD_VALUES).alias("award_number"),
        "prime_partner", "op_current", "op_approved",
    )


def hp_status_clean(hp_status: DataFrame) -> DataFrame:
    """Funded rows of the all-health-programming tracker with the status columns."""
    funded = F.col("fy2022_op_current").isNotNull() & ~F.isnan("fy2022_op_current")
    return hp_status.where(funded).select(*HP_COLUMNS)


def imported_hp_status(grid: DataFrame, cells: str = "A3:W") -> DataFrame:
    """The all-health-programming tracker from a cell range of its sheets, whose first row is the header.

    Text is trimmed and an empty cell is missing; ``NA`` is an answer and stays.
    """
    schema = SCHEMAS["hp_status"]
    header_row = parse_cell_ref(cells.split(":")[0])[0]
    rows = named_by_own_header(cell_range(grid, cells), schema.names, header_row)
    text = [blank_to_null(c, na_values=()).alias(c) for c in schema.names]
    return cast_to_schema(rows.select(text), schema)


def tbd_status_clean(tbd_status: DataFrame) -> DataFrame:
    """TBD tracker rows with an IM number; non-answers about HQ support become NULL."""
    hq = F.col("hq_support_needed")
    non_answer = in_list(hq, NON_ANSWERS) | contains_text(hq, "None")
    return tbd_status.where(F.col("im_number").isNotNull()).select(
        "im_number", "account", "mechanism_status_apr2023", "signed_off_by_mission",
        F.when(non_answer, F.lit(None).cast("string")).otherwise(hq).alias("hq_support_needed"),
        "additional_comments",
    )


def tracker_duplicates(hp_status: DataFrame) -> DataFrame:
    """Tracker rows whose (IM number, account, area) repeat, every member flagged."""
    return flag_duplicate_keys(hp_status_clean(hp_status), ["im_number", "account", "spsd_area"], "dup")


def plan_tbd_flag():
    """'TBD' for an undecided award number, else a marker when any tracker status says TBD."""
    award = F.col("award_number")
    statuses = ["mechanism_status_all_hp", "mechanism_status_all_hp_2020_2022", "mechanism_status_apr2023"]
    return case_rules(
        [
            (equals_text(award, "To be Determined") | contains_text(award, "TBD"), TBD_AWARD),
            (contains_text(statuses[0], "TBD") | contains_text(statuses[1], "TBD") | contains_text(statuses[2], "TBD"), TBD_BY_STATUS),
        ],
        default=None,
    ).cast("string")


def plan_status_flagged(
    plan_lines: DataFrame,
    cross_bureau: DataFrame,
    spsd_areas: DataFrame,
    hp_status: DataFrame,
    tbd_status: DataFrame,
) -> DataFrame:
    """Plan lines with cross-bureau owner, area owner, both trackers and the TBD flag (no vendor yet)."""
    versions = plan_versions(plan_lines)
    cb = cross_bureau.select(F.col("im_number").cast("long").alias("__cb_im"), F.col("managing_gh_entity").alias("__cb_entity"))
    out = null_safe_join(versions.withColumn("__im", F.col("im_number").cast("long")), cb, {"__im": "__cb_im"}, "left")
    out = left_join(out, spsd_areas.select("spsd_area", "spsd_area_entity"), ["spsd_area"])
    hp = hp_status_clean(hp_status).withColumnRenamed("im_number", "__im")
    out = left_join(out, hp, ["operating_unit", "account", "__im", "spsd_area"])
    tbd = tbd_status_clean(tbd_status).withColumnRenamed("im_number", "__im")
    out = left_join(out, tbd, ["__im", "account"])
    out = out.withColumn("cross_bureau_im", F.col("__cb_entity").isNotNull()).withColumn(
        "managing_gh_entity", F.coalesce("__cb_entity", "spsd_area_entity")
    ).withColumn("tbd_flag", plan_tbd_flag())
    return out.select(*[c for c in ENRICHED_COLUMNS if c != "award_vendor_name"])


def attach_award_vendor(flagged: DataFrame, award_register: DataFrame) -> DataFrame:
    """Vendor names of the award, joined only onto rows marked TBD by tracker status."""
    vendors = award_register.select("award_number", F.col("vendor_name").alias("award_vendor_name")).distinct()
    out = gated_left_join(flagged, vendors, ["award_number"], F.col("tbd_flag") == TBD_BY_STATUS)
    return out.select(*ENRICHED_COLUMNS)


def plan_status_enriched(
    plan_lines: DataFrame,
    cross_bureau: DataFrame,
    spsd_areas: DataFrame,
    hp_status: DataFrame,
    tbd_status: DataFrame,
    award_register: DataFrame,
) -> DataFrame:
    """Plan lines with cross-bureau owner, area owner, both trackers, TBD flag and vendor."""
    flagged = plan_status_flagged(plan_lines, cross_bureau, spsd_areas, hp_status, tbd_status)
    return attach_award_vendor(flagged, award_register)


def status_final():
    """One mechanism status from the three tracker answers (first true rule wins)."""
    s1, s2, s3 = F.col("mechanism_status_all_hp"), F.col("mechanism_status_all_hp_2020_2022"), F.col("mechanism_status_apr2023")
    name = F.col("implementing_mechanism")
    staffing = (
        is_true(regex_detect(name, "program", ignore_case=True)) & (contains_text(s1, "Other") | equals_text(s3, "Other"))
    ) | contains_any(name, STAFFING_NAME_PARTS)
    resolved = case_rules(
        [
            (staffing, F.lit(STAFFING)),
            (contains_text(s1, "Other") | contains_text(s2, "Other") | contains_text(s3, "Other"), F.lit(None).cast("string")),
            (equals_text(s1, "TBD - Unknown") & equals_text(s2, "TBD - Unknown") & contains_text(s3, "TBD - Expected"), s3),
            ((s1 == s2) & (s2 == s3), s3),
            ((s1 == s2) & s3.isNull(), s1),
            ((s1 == s3) & s2.isNull(), s1),
        ],
        default=F.lit(None).cast("string"),
    )
    flag = F.col("tbd_flag")
    # A resolved status without 'TBD' is prefixed on TBD awards and erased when the flag is missing.
    return (
        F.when(resolved.isNull() | contains_text(resolved, "TBD"), resolved)
        .when(flag.isNull(), F.lit(None).cast("string"))
        .when(flag == TBD_AWARD, F.concat(F.lit("TBD - Expected "), resolved))
        .otherwise(resolved)
    )


def plan_status_tracker_full(enriched: DataFrame) -> DataFrame:
    """Every enriched column with status_final placed after the April 2023 status."""
    cols = list(ENRICHED_COLUMNS)
    cols.insert(cols.index("mechanism_status_apr2023") + 1, "status_final")
    return enriched.withColumn("status_final", status_final()).select(*cols)


def plan_status_tracker(enriched: DataFrame) -> DataFrame:
    return plan_status_tracker_full(enriched).select(*TRACKER_COLUMNS)


def plan_approved_only(plan_lines: DataFrame) -> DataFrame:
    """Approved lines with no current line of the same key: what the version join loses."""
    approved = plan_version(plan_lines, "approved").where(not_footer())
    current = plan_version(plan_lines, "current").select(*PLAN_KEYS).distinct()
    return anti_join(approved, current, PLAN_KEYS).select(*PLAN_KEYS, F.col("amount").alias("op_approved"))


def plan_variance_by_unit(plan_lines: DataFrame) -> DataFrame:
    """Current against approved totals per unit and area, each version summed separately."""
    rows = plan_lines.where(not_footer() & F.col("version").isin("current", "approved"))
    grouped = rows.groupBy("operating_unit", "spsd_area").agg(
        sum_or_zero(F.when(F.col("version") == "current", F.col("amount"))).alias("op_current"),
        sum_or_zero(F.when(F.col("version") == "approved", F.col("amount"))).alias("op_approved"),
    )
    return grouped.withColumn("variance", F.col("op_current") - F.col("op_approved"))


def plan_key_duplicates(plan_lines: DataFrame) -> DataFrame:
    """Plan keys repeated within one version (they multiply rows of the version join)."""
    grouped = plan_lines.where(not_footer()).groupBy("version", *PLAN_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return grouped.where(F.col("n") > 1)


def plan_rejected_ids(plan_lines: DataFrame) -> DataFrame:
    """Plan lines whose IM number text is present but not an integer, with the reason."""
    rows = plan_lines.where(not_footer() & F.col("im_number").isNotNull()).select(
        "version", "operating_unit", "implementing_mechanism", F.col("im_number").alias("im_number_raw"), "amount",
        int_parse_problem("im_number").alias("reason"),
    )
    return rows.where(F.col("reason").isNotNull())


def plan_status_summary(tracker: DataFrame) -> DataFrame:
    return tracker.groupBy("operating_unit", "status_final").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("op_current").alias("op_current")
    )


def tbd_mechanisms_by_unit(enriched: DataFrame) -> DataFrame:
    """Undecided mechanisms and their current plan dollars per operating unit."""
    flagged = enriched.where(F.col("tbd_flag").isNotNull())
    counts = flagged.groupBy("operating_unit").agg(
        F.count_distinct(F.when(F.col("tbd_flag") == TBD_AWARD, F.col("im_number"))).alias("tbd_award"),
        F.count_distinct(F.when(F.col("tbd_flag") == TBD_BY_STATUS, F.col("im_number"))).alias("tbd_status"),
    )
    dollars = (
        flagged.select("operating_unit", "im_number", "account", "spsd_area", "award_number", "op_current").distinct()
        .groupBy("operating_unit").agg(F.sum("op_current").alias("op_current_tbd"))
    )
    return null_safe_join(counts, dollars, ["operating_unit"], "left")


def cross_bureau_overrides(plan_lines: DataFrame, cross_bureau: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """Plan mechanisms whose cross-bureau entity overrides a different area entity."""
    versions = plan_versions(plan_lines).select("im_number", "spsd_area")
    cb = cross_bureau.select(F.col("im_number").cast("long").alias("__im"), F.col("managing_gh_entity").alias("cross_bureau_entity"))
    joined = versions.join(cb, F.col("im_number").cast("long") == F.col("__im"), "inner")
    areas = spsd_areas.select(F.col("spsd_area").alias("__area"), F.col("spsd_area_entity").alias("area_entity"))
    joined = joined.join(areas, F.col("spsd_area") == F.col("__area"), "inner")
    differs = F.col("cross_bureau_entity").isNotNull() & (
        F.col("area_entity").isNull() | (F.col("area_entity") != F.col("cross_bureau_entity"))
    )
    return joined.where(differs).select("im_number", "spsd_area", "area_entity", "cross_bureau_entity").distinct()


def vendor_lookup_fanout(flagged: DataFrame, award_register: DataFrame) -> DataFrame:
    """Award numbers with several vendor names, and how many plan rows the vendor join would multiply."""
    pairs = award_register.select("award_number", "vendor_name").distinct()
    multi = pairs.groupBy("award_number").agg(F.count(F.lit(1)).alias("n_vendors")).where(F.col("n_vendors") > 1)
    plan_rows = (
        flagged.where(equals_text("tbd_flag", TBD_BY_STATUS))
        .groupBy("award_number").agg(F.count(F.lit(1)).alias("n_plan_rows"))
    )
    out = null_safe_join(multi, plan_rows, ["award_number"], "left")
    return out.withColumn("n_plan_rows", F.coalesce("n_plan_rows", F.lit(0)).cast("long"))


def tracker_coverage(plan_lines: DataFrame, hp_status: DataFrame, tbd_status: DataFrame) -> DataFrame:
    """Plan mechanisms missing from one or both status trackers."""
    mechs = (
        plan_versions(plan_lines).where(F.col("im_number").isNotNull())
        .groupBy("im_number").agg(F.count(F.lit(1)).alias("n_plan_rows"))
    )
    hp = hp_status_clean(hp_status).select(F.col("im_number").alias("__hp")).where(F.col("__hp").isNotNull()).distinct()
    tbd = tbd_status_clean(tbd_status).select(F.col("im_number").alias("__tbd")).distinct()
    out = mechs.join(hp, F.col("im_number").cast("long") == F.col("__hp"), "left").join(
        tbd, F.col("im_number").cast("long") == F.col("__tbd"), "left"
    )
    out = out.select(
        "im_number", F.col("__hp").isNotNull().alias("in_hp"), F.col("__tbd").isNotNull().alias("in_tbd"), "n_plan_rows"
    )
    return out.where(~(F.col("in_hp") & F.col("in_tbd")))


def plan_award_side(plan_lines: DataFrame) -> DataFrame:
    award = F.col("award_number")
    rows = plan_versions(plan_lines).where(award.isNotNull() & (award != "To be Determined") & ~award.contains("TBD"))
    return rows.groupBy("award_number").agg(F.sum("op_current").alias("op_current"))
