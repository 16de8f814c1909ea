"""Award reports built from the two obligation extracts and the subaward history.

Flow: the HL and GH extracts are merged into distinct obligation lines, each line's
program area is mapped to its owning office, and the lines are summarized into one
master row per award (officer, vendor, entity list, multi-entity flag, as-of date).
The subaward history then adds which GH office manages the award, and the earlier
manual coding is audited against the result.

Input order matters for "first" rows: extract HL comes before GH, then ``row_no``.
Each first-row choice is a mergeable ``min``, so a heavy award is reduced on every
partition instead of being sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import concat_text, contains_text, in_list, is_true, regex_detect
from ledgerloom.functions.parsing import parse_mdy_date
from ledgerloom.functions.regex import regex_search_column
from ledgerloom.operators.aggregates import (
    count_distinct_with_null,
    first_by_order,
    first_row_per_key,
    sole_value,
)
from ledgerloom.operators.joins import anti_join, attach_scalar, left_join, null_safe_join

# The nine columns that describe an obligation line in the award reports.
LINE_COLUMNS = [
    "document_number", "vendor_name", "program_area", "program_area_name", "managing_organization",
    "cor_aor_name", "contact", "obligation_header_description", "equivalent_spsd_area_code",
]
# Columns of an award row (the line without its area columns).
AWARD_COLUMNS = [
    "document_number", "vendor_name", "managing_organization", "cor_aor_name", "contact",
    "obligation_header_description",
]
# Columns that only say where a line came from; equal lines from both extracts are one line.
SOURCE_COLUMNS = ["row_no", "extract", "report_parameter"]

MASTER_COLUMNS = AWARD_COLUMNS + ["multiple_spsd_area_entities", "spsd_area_entities", "as_of_date"]

# Entity codes that the earlier manual coding used for cross-cutting work; they are never
# compared against the entity list.
CROSS_CUTTING_CODES = ["CII", "PPP", "OCS", "OHS", "PDMS"]
# Entities an infectious-disease (GH/ID) award may legitimately be coded to.
ID_DIVISION_PATTERN = "pmi|tb|ntd|ghs"


def extract_rank():
    """Rank of an obligation row's extract: HL first, then GH, then any other extract."""
    return F.when(F.col("extract") == "HL", 0).when(F.col("extract") == "GH", 1).otherwise(2)


def keyed_lines(obligations: DataFrame) -> DataFrame:
    """Obligation rows that name an award."""
    return obligations.where(F.col("document_number").isNotNull())


def area_name(program_area="program_area", program_area_name="program_area_name"):
    """Area lookup key: code, one space, name, with a missing part printed as NA."""
    return concat_text(program_area, program_area_name)


def obligation_areas(obligations: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """Distinct obligation lines of both extracts, each mapped to its area's owning office(s)."""
    lines = keyed_lines(obligations).select(*LINE_COLUMNS).distinct()
    lines = lines.withColumn("spsd_area", area_name())
    return left_join(lines, spsd_areas.select("spsd_area", "spsd_area_entity"), ["spsd_area"])


def first_seen_lines(obligations: DataFrame) -> DataFrame:
    """Distinct keyed obligation lines with the input order of their first source row.

    ``first_seen`` is the struct (extract rank, row_no). The raw rows are reduced with
    one plain ``min(row_no)`` per extract rank, which stays on the hash-aggregate path
    for any row numbers; the struct is built from those minimums afterwards.
    """
    rank = extract_rank()
    mins = keyed_lines(obligations).groupBy(*LINE_COLUMNS).agg(
        *[F.min(F.when(rank == r, F.col("row_no"))).alias(f"__m{r}") for r in (0, 1, 2)]
    )
    first = F.coalesce(
        *[
            F.when(F.col(f"__m{r}").isNotNull(), F.struct(F.lit(r).alias("extract_rank"), F.col(f"__m{r}").alias("row_no")))
            for r in (0, 1, 2)
        ]
    )
    return mins.select(*LINE_COLUMNS, first.alias("first_seen"))


def _area_lines(lines: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    keyed = lines.withColumn("spsd_area", area_name())
    return left_join(keyed, spsd_areas.select("spsd_area", "spsd_area_entity"), ["spsd_area"])


def entity_summary(area_lines: DataFrame) -> DataFrame:
    """Per (award, header description): multi-entity flag and the entity list in first-seen order.

    One aggregate per (award, description, entity) finds each entity's first appearance;
    a second gathers those entities (a bounded list: the area lookup is small), counts
    them for the flag (a missing entity counts as one value) and orders them. The list
    prints a missing entity as NA and then removes every '; NA' and every remaining 'NA'
    text, as the published report does (so 'MENA' becomes 'ME').
    """
    keys = ["document_number", "obligation_header_description"]
    firsts = area_lines.groupBy(*keys, "spsd_area_entity").agg(F.min("first_seen").alias("o"))
    entry = F.struct(
        F.col("o"), F.col("spsd_area_entity").isNull().alias("n"), F.col("spsd_area_entity").alias("v")
    )
    grouped = firsts.groupBy(*keys).agg(
        (F.count(F.lit(1)) > 1).alias("multiple_spsd_area_entities"),
        F.sort_array(F.collect_list(entry)).alias("__items"),
    )
    joined = F.array_join(F.transform("__items", lambda e: F.coalesce(e["v"], F.lit("NA"))), "; ")
    cleaned = F.replace(F.replace(joined, F.lit("; NA"), F.lit("")), F.lit("NA"), F.lit(""))
    return grouped.select(*keys, "multiple_spsd_area_entities", cleaned.alias("spsd_area_entities"))


def first_award_rows_of_lines(lines: DataFrame) -> DataFrame:
    """For each award, the award columns of its earliest line (lines carry ``first_seen``)."""
    values = [c for c in AWARD_COLUMNS if c != "document_number"]
    first = lines.groupBy("document_number").agg(first_by_order(["first_seen"], values).alias("__f"))
    return first.select("document_number", *[F.col(f"__f.{v}").alias(v) for v in values])


def first_award_rows(obligations: DataFrame) -> DataFrame:
    """For each award, the award columns of its first line in input order."""
    return first_award_rows_of_lines(first_seen_lines(obligations))


def extract_as_of_date(obligations: DataFrame, extract: str = "HL") -> DataFrame:
    """One-row table: the as-of date in the named extract's report parameter (NULL if absent)."""
    param = obligations.where(F.col("extract") == extract).agg(
        F.min(F.struct("row_no", "report_parameter")).alias("__p")
    )
    return param.select(parse_mdy_date(F.col("__p.report_parameter")).alias("as_of_date"))


def award_rows(obligations: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """One row per award with entity list and multi-entity flag; it depends on the award's own lines only.

    The distinct lines are aggregated once; the entity summary and the first award row
    both start from that aggregate, so the extract is shuffled once for both.
    """
    lines = first_seen_lines(obligations)
    summary = entity_summary(_area_lines(lines, spsd_areas))
    rows = first_award_rows_of_lines(lines)
    return null_safe_join(rows, summary, ["document_number", "obligation_header_description"], "left")


def award_master(obligations: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """One master row per award, with the report's as-of date on each."""
    return attach_scalar(award_rows(obligations, spsd_areas), extract_as_of_date(obligations)).select(*MASTER_COLUMNS)


def office_summary(subaward_history: DataFrame) -> DataFrame:
    """Per award in the history: several GH offices or not, and the office when there is one."""
    office = "cto_aor_person_id_pa_office"
    return subaward_history.groupBy("contract_piid").agg(
        (count_distinct_with_null(office) > 1).alias("multiple_gh_offices"),
        sole_value(office).alias("gh_office"),
    )


def award_office_assignment(master: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Award master with the multi-office flag and single office; NULL for awards with no history."""
    return null_safe_join(master, office_summary(subaward_history), {"document_number": "contract_piid"}, "left")


def coding_audit(assignment: DataFrame, award_register: DataFrame) -> DataFrame:
    """Flags where the earlier manual coding disagrees with the entity list (flag_1) or the organization (flag_2)."""
    codings = award_register.select("award_number", "original_coding").distinct()
    rows = null_safe_join(
        assignment.select("document_number", "managing_organization", "spsd_area_entities"),
        codings,
        {"document_number": "award_number"},
        "left",
    )
    orig, org, ents = F.col("original_coding"), F.col("managing_organization"), F.col("spsd_area_entities")
    flag_1 = (
        F.when(orig.isNull(), F.lit(False))
        .when(in_list(orig, CROSS_CUTTING_CODES), F.lit(False))
        .otherwise(~regex_search_column(ents, orig))
    )
    id_coded = regex_detect(orig, ID_DIVISION_PATTERN, ignore_case=True)
    flag_2 = (
        F.when(org.isNull(), F.lit(None).cast("boolean"))
        .when(~contains_text(org, "GH/"), F.lit(False))
        .when(contains_text(org, "GH/ID"), F.when(orig.isNull(), F.lit(None).cast("boolean")).otherwise(~is_true(id_coded)))
        .when(orig.isNull(), F.lit(None).cast("boolean"))
        .otherwise(~regex_search_column(org, orig))
    )
    return rows.select(
        "document_number", "managing_organization", "spsd_area_entities", "original_coding",
        flag_1.alias("flag_1"), flag_2.alias("flag_2"),
    )


def report_as_of_dates(obligations: DataFrame) -> DataFrame:
    """The as-of date read from each extract's report parameter text."""
    pairs = obligations.select("extract", "report_parameter").distinct()
    return pairs.withColumn("as_of_date", parse_mdy_date("report_parameter"))


def distinct_lines(obligations: DataFrame) -> DataFrame:
    """Keyed obligation lines with source columns removed, so lines in both extracts count once."""
    cols = [c for c in obligations.columns if c not in SOURCE_COLUMNS]
    return keyed_lines(obligations).select(*cols).distinct()


def unmapped_program_areas(obligations: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """Program areas the area lookup does not know, with the awards and lines that use them."""
    lines = distinct_lines(obligations).withColumn("spsd_area", area_name())
    unmapped = anti_join(lines, spsd_areas.select("spsd_area").distinct(), ["spsd_area"])
    return unmapped.groupBy("spsd_area").agg(
        F.count_distinct("document_number").alias("n_awards"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def award_obligation_totals(obligations: DataFrame) -> DataFrame:
    """Obligated dollars and line counts per award and original fiscal year."""
    return distinct_lines(obligations).groupBy("document_number", "original_fy").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("obligated_amount").alias("obligated")
    )


def obligation_extract_overlap(obligations: DataFrame) -> DataFrame:
    """Per award, how many distinct lines are only in HL, only in GH, or in both extracts."""
    cols = [c for c in obligations.columns if c not in SOURCE_COLUMNS]
    lines = keyed_lines(obligations).groupBy(*cols).agg(
        F.max((F.col("extract") == "HL").cast("int")).alias("hl"),
        F.max((F.col("extract") == "GH").cast("int")).alias("gh"),
    )
    hl, gh = F.coalesce(F.col("hl"), F.lit(0)), F.coalesce(F.col("gh"), F.lit(0))
    return lines.groupBy("document_number").agg(
        F.sum(F.when((hl == 1) & (gh == 0), 1).otherwise(0)).cast("long").alias("only_hl"),
        F.sum(F.when((hl == 0) & (gh == 1), 1).otherwise(0)).cast("long").alias("only_gh"),
        F.sum(F.when((hl == 1) & (gh == 1), 1).otherwise(0)).cast("long").alias("in_both"),
    )


def awards_without_subawards(
    obligations: DataFrame, subaward_history: DataFrame, subaward_current: DataFrame
) -> DataFrame:
    """Awards with obligations but no subaward in the history or the current file."""
    totals = distinct_lines(obligations).groupBy("document_number").agg(F.sum("obligated_amount").alias("obligated"))
    orgs = first_award_rows(obligations).select("document_number", "managing_organization")
    awards = null_safe_join(totals, orgs, ["document_number"], "left")
    seen = (
        subaward_history.select(F.col("contract_piid").alias("document_number"))
        .unionByName(subaward_current.select("document_number"))
        .distinct()
    )
    return anti_join(awards, seen, ["document_number"]).select("document_number", "managing_organization", "obligated")


def award_register_drift(master: DataFrame, award_register: DataFrame) -> DataFrame:
    """Register entries whose vendor or organization differs from the award master, or whose award it lacks.

    Each distinct (award, vendor, organization) of the released register is compared
    with the master row of the same award, exact text, NULL equal to NULL.
    """
    register = award_register.select(
        "award_number", F.col("vendor_name").alias("register_vendor"),
        F.col("managing_organization").alias("register_organization"),
    ).distinct()
    current = master.select(
        F.col("document_number").alias("award_number"), F.col("vendor_name").alias("master_vendor"),
        F.col("managing_organization").alias("master_organization"), F.lit(True).alias("__in"),
    )
    joined = null_safe_join(register, current, ["award_number"], "left")
    out = joined.select(
        "award_number", "register_vendor", "master_vendor", "register_organization", "master_organization",
        F.col("__in").isNotNull().alias("in_master"),
        (~F.col("register_vendor").eqNullSafe(F.col("master_vendor"))).alias("vendor_differs"),
        (~F.col("register_organization").eqNullSafe(F.col("master_organization"))).alias("organization_differs"),
    )
    return out.where(~F.col("in_master") | F.col("vendor_differs") | F.col("organization_differs"))


def award_entity_obligations(obligations: DataFrame, spsd_areas: DataFrame) -> DataFrame:
    """Obligated dollars per owning office (area entity) and original fiscal year.

    Lines exported by both extracts count once. A line whose area maps to two offices
    counts for each of them; unmapped areas form the NULL office group.
    """
    lines = distinct_lines(obligations).withColumn("spsd_area", area_name())
    mapped = left_join(lines, spsd_areas.select("spsd_area", "spsd_area_entity"), ["spsd_area"])
    return mapped.groupBy("spsd_area_entity", "original_fy").agg(
        F.count_distinct("document_number").alias("n_awards"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("obligated_amount").alias("obligated"),
    )


def award_reference_changes(award_reference_runs: DataFrame) -> DataFrame:
    """Awards whose vendor, office or list of offices differs from the run before.

    Each run is compared with the latest earlier one. Of several rows for an award in a run the
    first counts. Awards that only one of the two runs holds are left out.
    """
    values = ["vendor_name", "multiple_gh_offices", "gh_office", "spsd_area_entities"]
    rows = first_row_per_key(award_reference_runs, ["run_date", "document_number"], ["row_no"]).select("run_date", "document_number", *values)
    dates = award_reference_runs.agg(F.collect_set("run_date").alias("_dates"))  # one per run
    before = F.array_max(F.filter("_dates", lambda d: d < F.col("run_date")))
    later = attach_scalar(rows.withColumnsRenamed({v: f"new_{v}" for v in values}), dates).withColumn("previous_run_date", before)
    earlier = rows.withColumnsRenamed({"run_date": "previous_run_date"} | {v: f"old_{v}" for v in values})
    both = later.join(earlier, ["previous_run_date", "document_number"])
    offices = lambda c: F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce(c, F.lit("")), "; "), lambda x: x != "")))
    differs = lambda *names: reduce(lambda a, b: a | b, [~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")) for n in names])
    flags = {
        "vendor_changed": differs("vendor_name"), "office_changed": differs("gh_office", "multiple_gh_offices"),
        "entities_changed": offices("old_spsd_area_entities") != offices("new_spsd_area_entities"),
    }
    return both.withColumns(flags).where(" OR ".join(flags)).select(
        "run_date", "previous_run_date", "document_number", *flags, *[f"{age}_{v}" for v in values for age in ("old", "new")]
    )
