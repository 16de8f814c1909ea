"""Reports that cross subject areas: plan against obligations, plan against budget,
lookup quality and vendor spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import normalize_name
from ledgerloom.functions.parsing import parse_int_lenient
from ledgerloom.plans.awards import distinct_lines
from ledgerloom.plans.operating_plan import not_footer, plan_award_side, plan_version


def award_plan_reconciliation(plan_lines: DataFrame, obligations: DataFrame) -> DataFrame:
    """Award numbers named in the operating plan against those in the obligation extracts."""
    plan = plan_award_side(plan_lines).withColumn("__p", F.lit(True))
    obl = (
        distinct_lines(obligations).groupBy(F.col("document_number").alias("award_number"))
        .agg(F.sum("obligated_amount").alias("obligated")).withColumn("__o", F.lit(True))
    )
    both = plan.join(obl, ["award_number"], "full_outer")
    return both.select(
        "award_number",
        F.coalesce("__p", F.lit(False)).alias("in_plan"),
        F.coalesce("__o", F.lit(False)).alias("in_obligations"),
        "op_current", "obligated",
    )


def plan_budget_reconciliation(budget_lines: DataFrame, plan_lines: DataFrame, cycle: str = "2022 COP") -> DataFrame:
    """Per mechanism: planned budget funding of one cycle against current operating-plan dollars."""
    cop = (
        budget_lines.where((F.col("planning_cycle") == cycle) & F.col("mechanism_id").isNotNull())
        .groupBy("mechanism_id").agg(F.sum("total_planned_funding").alias("cop_funding"))
    )
    current = plan_version(plan_lines, "current").where(not_footer()).withColumn(
        "mechanism_id", parse_int_lenient("im_number").cast("long")
    )
    op = current.where(F.col("mechanism_id").isNotNull()).groupBy("mechanism_id").agg(F.sum("amount").alias("op_current"))
    both = cop.join(op, ["mechanism_id"], "full_outer")
    return both.select(
        "mechanism_id", "cop_funding", "op_current", (F.col("op_current") - F.col("cop_funding")).alias("difference")
    )


def lookup_key_conflicts(
    operating_units: DataFrame, spsd_areas: DataFrame, cross_bureau: DataFrame, award_register: DataFrame
) -> DataFrame:
    """Lookup keys that carry more than one distinct row and would multiply joined rows."""
    lookups = [
        ("operating_units", operating_units, "operating_unit"),
        ("spsd_areas", spsd_areas, "spsd_area"),
        ("cross_bureau", cross_bureau, "im_number"),
        ("award_register", award_register.select("award_number", "vendor_name"), "award_number"),
    ]
    parts = []
    for name, df, key in lookups:
        grouped = df.distinct().groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(grouped.where(F.col("n_rows") > 1).select(F.lit(name).alias("lookup"), "key_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_name_variants(
    obligations: DataFrame, award_register: DataFrame, subaward_history: DataFrame, subaward_current: DataFrame
) -> DataFrame:
    """Vendor names recorded for one award in spellings that differ only by case or spacing."""
    pairs = (
        obligations.select(F.col("document_number"), "vendor_name")
        .unionByName(award_register.select(F.col("award_number").alias("document_number"), "vendor_name"))
        .unionByName(subaward_history.select(F.col("contract_piid").alias("document_number"), "vendor_name"))
        .unionByName(subaward_current.select("document_number", "vendor_name"))
        .where(F.col("document_number").isNotNull() & F.col("vendor_name").isNotNull())
        .distinct()
    )
    normalized = pairs.withColumn("normalized_vendor", normalize_name("vendor_name")).where(F.col("normalized_vendor") != "")
    # Only the distinct spellings of one name are gathered per group.
    grouped = normalized.groupBy("document_number", "normalized_vendor").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("vendor_name")).alias("__v")
    )
    return grouped.where(F.col("n_variants") > 1).select(
        "document_number", "normalized_vendor", "n_variants", F.array_join("__v", " | ").alias("variants")
    )
