"""Subaward reports: review queues, history merge, changes and summaries.

The current subaward file is the largest input and one award can hold a large share of
its rows. Every report here therefore aggregates with partial (map-side) aggregation,
compares against the history with NULL-matching anti-joins, and avoids windows over a
whole award: the running total per award uses ``running_totals``, which splits each
award by its finer sort keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import blank_to_null
from ledgerloom.operators.aggregates import count_distinct_with_null, strict_max, sum_or_zero
from ledgerloom.operators.columns import sort_rows
from ledgerloom.operators.joins import anti_join, attach_scalar, null_safe_join
from ledgerloom.operators.windows import running_totals
from ledgerloom.sources.tables import SCHEMAS, check_schema

GH_MARK = "GH/"

NEW_SUBAWARD_COLUMNS = [
    "cor_aor_name", "managing_organization", "document_number", "obligation_header_description", "vendor_name",
    "subaward_number", "subaward_amount", "subaward_action_date", "subawardee_name", "subaward_description",
]
# Columns on which a current subaward is recognised in the history.
SEEN_KEYS = ["subaward_number", "subawardee_name", "subawardee_country_name", "subaward_pop_country_name"]
AWARD_GROUP = ["cor_aor_name", "managing_organization", "document_number", "obligation_header_description", "vendor_name"]
NEW_AWARD_COLUMNS = AWARD_GROUP + ["latest_obligation_fy", "date_added"]
# Fixed schemas of the review snapshot and the new-awards log.
NEW_SUBAWARD_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType) for f in SCHEMAS["subaward_current"].fields if f.name in NEW_SUBAWARD_COLUMNS]
)
NEW_AWARDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AWARD_GROUP]
    + [T.StructField("latest_obligation_fy", T.IntegerType()), T.StructField("date_added", T.StringType())]
)
MERGED_COLUMNS = [
    "contract_piid", "subaward_number", "subaward_amount", "subaward_action_date", "subawardee_name",
    "subawardee_country_name", "subaward_pop_country_name", "subaward_description", "source",
]


def gh_rows(subaward_current: DataFrame) -> DataFrame:
    """Subaward rows of awards managed by a GH office.

    Filters are plain predicates (a NULL test drops the row, as required), so Parquet
    receives them as pushed-down filters.
    """
    return subaward_current.where(F.col("managing_organization").contains(GH_MARK))


def unseen_subawards(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Current rows of multi-office GH awards that the history has not seen, with all their columns."""
    candidates = gh_rows(subaward_current).where(F.col("multiple_gh_offices") == F.lit(True))
    seen = subaward_history.select(*SEEN_KEYS).distinct()
    return anti_join(candidates, seen, SEEN_KEYS)


def new_subawards(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Subawards of multi-office GH awards that the history has not seen; repeats kept."""
    return unseen_subawards(subaward_current, subaward_history).select(*NEW_SUBAWARD_COLUMNS)


def new_awards(subaward_current: DataFrame, subaward_history: DataFrame, run_date: str) -> DataFrame:
    """GH award groups unknown to the history, with their latest obligation year and the run date."""
    groups = gh_rows(subaward_current).groupBy(*AWARD_GROUP).agg(strict_max("original_fy").alias("latest_obligation_fy"))
    known = subaward_history.select(F.col("contract_piid").alias("document_number")).distinct()
    fresh = anti_join(groups, known, ["document_number"])
    return fresh.withColumn("date_added", F.lit(run_date)).select(*NEW_AWARD_COLUMNS)


def new_awards_log_order(rows: DataFrame) -> DataFrame:
    """Order in which new awards are appended to the log: by officer, then latest year."""
    return sort_rows(rows, ["cor_aor_name", "latest_obligation_fy"])


def subaward_extract_clean(subaward_current: DataFrame) -> DataFrame:
    """The current file as a delimited extract reads: trimmed text, blank and NA as missing."""
    check_schema(subaward_current, SCHEMAS["subaward_current"], "subaward_current")
    cols = []
    for field in SCHEMAS["subaward_current"].fields:
        c = F.col(field.name)
        cols.append(blank_to_null(c).alias(field.name) if field.dataType.simpleString() == "string" else c)
    return subaward_current.select(*cols)


def _merge_candidates(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    current = subaward_current.select(
        F.col("document_number").alias("contract_piid"), *MERGED_COLUMNS[1:-1], F.lit("current").alias("source"),
        F.lit(0).alias("__rank"),
    )
    history = subaward_history.select(*MERGED_COLUMNS[:-1], F.lit("history").alias("source"), F.lit(1).alias("__rank"))
    return current.unionByName(history)


def subaward_history_merge(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """One row per (award, subaward number), current values winning over history.

    Within the winning table the row with the latest action date, then the largest
    amount, then the smallest names and description (NULLs last at each step) is kept.
    The choice is a ``min`` over a sort struct: a mergeable aggregate, so a heavy award
    is reduced on every partition instead of sorted in one task.
    """
    rows = _merge_candidates(subaward_current, subaward_history)
    date, amount = F.col("subaward_action_date"), F.col("subaward_amount")
    sort_key = F.struct(
        F.col("__rank").alias("k0"),
        date.isNull().alias("k1"), (-F.datediff(date, F.lit("1970-01-01"))).alias("k2"),
        amount.isNull().alias("k3"), (-amount).alias("k4"),
        *[x for c in ("subawardee_name", "subawardee_country_name", "subaward_pop_country_name", "subaward_description")
          for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(f"{c}_key"))],
    )
    values = [c for c in MERGED_COLUMNS if c not in ("contract_piid", "subaward_number")]
    best = rows.groupBy("contract_piid", "subaward_number").agg(
        F.min(F.struct(sort_key.alias("k"), *[F.col(v) for v in values])).alias("__best")
    )
    return best.select("contract_piid", "subaward_number", *[F.col(f"__best.{v}").alias(v) for v in values])


def subaward_changes(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Subawards whose amount in the current file differs from the history."""
    hist = (
        subaward_history.where(F.col("contract_piid").isNotNull() & F.col("subaward_number").isNotNull())
        .groupBy(F.col("contract_piid").alias("document_number"), "subaward_number")
        .agg(F.max("subaward_amount").alias("history_amount"))
    )
    cur = (
        subaward_current.where(F.col("document_number").isNotNull() & F.col("subaward_number").isNotNull())
        .groupBy("document_number", "subaward_number")
        .agg(F.max("subaward_amount").alias("current_amount"))
    )
    both = hist.join(cur, ["document_number", "subaward_number"], "inner")
    return both.where(~F.col("history_amount").eqNullSafe(F.col("current_amount"))).select(
        "document_number", "subaward_number", "history_amount", "current_amount",
        (F.col("current_amount") - F.col("history_amount")).alias("change"),
    )


def late_reported_subawards(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Current subawards dated inside the period the history covers but missing from it."""
    cutoff = subaward_history.agg(F.max("subaward_action_date").alias("__cutoff"))
    rows = attach_scalar(subaward_current.where(F.col("subaward_action_date").isNotNull()), cutoff)
    rows = rows.where(F.col("subaward_action_date") <= F.col("__cutoff"))
    known = subaward_history.select(F.col("contract_piid").alias("document_number"), "subaward_number").distinct()
    late = anti_join(rows, known, ["document_number", "subaward_number"])
    return late.select(
        "document_number", "subaward_number", "subaward_action_date", "subaward_amount",
        F.datediff("__cutoff", "subaward_action_date").alias("days_late"),
    ).distinct()


def subaward_duplicate_rows(subaward_current: DataFrame) -> DataFrame:
    """Rows of the current file that occur more than once, with their number of copies."""
    cols = subaward_current.columns
    grouped = subaward_current.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(*cols, "copies")


def subaward_totals_by_award(subaward_current: DataFrame) -> DataFrame:
    """Per award: distinct subawards and subawardees, total amount, first and last action dates."""
    rows = subaward_current.distinct()
    return rows.groupBy("document_number").agg(
        F.count_distinct("subaward_number").alias("n_subawards"),
        F.count_distinct("subawardee_name").alias("n_subawardees"),
        F.sum("subaward_amount").alias("total_amount"),
        F.min("subaward_action_date").alias("first_action_date"),
        F.max("subaward_action_date").alias("last_action_date"),
    )


def subaward_localization_share(subaward_current: DataFrame) -> DataFrame:
    """Per country of performance, the share of dollars going to subawardees based there."""
    rows = subaward_current.distinct().where(F.col("subaward_pop_country_name").isNotNull())
    local = F.col("subawardee_country_name") == F.col("subaward_pop_country_name")
    grouped = rows.groupBy("subaward_pop_country_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum_or_zero("subaward_amount").alias("total_amount"),
        sum_or_zero(F.when(local, F.col("subaward_amount"))).alias("local_amount"),
    )
    return grouped.withColumn(
        "local_share", F.when(F.col("total_amount") != 0, F.col("local_amount") / F.col("total_amount"))
    )


def monthly_amounts(rows: DataFrame) -> DataFrame:
    """Dollars and counts per action month and managing organization (rows already distinct)."""
    dated = rows.where(F.col("subaward_action_date").isNotNull())
    return dated.groupBy(F.trunc("subaward_action_date", "month").alias("month"), "managing_organization").agg(
        F.count(F.lit(1)).alias("n_rows"), sum_or_zero("subaward_amount").alias("total_amount")
    )


def subaward_monthly_amounts(subaward_current: DataFrame) -> DataFrame:
    return monthly_amounts(subaward_current.distinct())


def subaward_cumulative_by_award(subaward_current: DataFrame) -> DataFrame:
    """Running subaward dollars per award in (action date, subaward number, amount) order."""
    tuples = subaward_current.select(
        "document_number", "subaward_number", "subaward_action_date", "subaward_amount"
    ).distinct()
    out = running_totals(
        tuples, "document_number", ["subaward_action_date", "subaward_number", "subaward_amount"], "subaward_amount",
        position="position", total="cumulative_amount",
    )
    return out.select(
        "document_number", "subaward_number", "subaward_action_date", "subaward_amount", "position", "cumulative_amount"
    )


def award_office_drift(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Awards whose multi-office flag in the current file disagrees with the history."""
    hist = subaward_history.groupBy(F.col("contract_piid").alias("document_number")).agg(
        (count_distinct_with_null("cto_aor_person_id_pa_office") > 1).alias("history_flag")
    )
    flag = F.col("multiple_gh_offices")
    cur = subaward_current.where(flag.isNotNull()).groupBy("document_number").agg(
        F.bool_or(flag).alias("__any"), F.bool_and(flag).alias("__all")
    )
    cur = cur.select(
        "document_number",
        F.when(F.col("__all"), "true").when(~F.col("__any"), "false").otherwise("mixed").alias("current_flag"),
    )
    joined = null_safe_join(cur, hist, ["document_number"], "left")
    drift = F.col("history_flag").isNull() | (
        F.col("current_flag") != F.when(F.col("history_flag"), "true").otherwise("false")
    )
    return joined.where(drift).select("document_number", "current_flag", "history_flag")


def officer_review_load(new_subaward_rows: DataFrame, new_award_rows: DataFrame) -> DataFrame:
    """Per award officer: rows in the new-subaward queue and in the new-award list."""
    stacked = new_subaward_rows.select("cor_aor_name", F.lit(1).alias("s"), F.lit(0).alias("a")).unionByName(
        new_award_rows.select("cor_aor_name", F.lit(0).alias("s"), F.lit(1).alias("a"))
    )
    return stacked.groupBy("cor_aor_name").agg(
        F.sum("s").cast("long").alias("new_subawards"), F.sum("a").cast("long").alias("new_awards")
    )


def top_awards_by_subawards(subaward_current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` awards with the most distinct subawards (ties by award number)."""
    from pyspark.sql import Window

    rows = subaward_current.where(F.col("document_number").isNotNull()).distinct()
    per_award = rows.groupBy("document_number").agg(
        F.count_distinct("subaward_number").alias("n_subawards"), F.sum("subaward_amount").alias("total_amount")
    )
    # A distributed top-k: each partition keeps its best k before the final merge.
    top = per_award.orderBy(F.col("n_subawards").desc(), F.col("document_number").asc()).limit(k)
    # The window below only ever sees the k rows that survived the limit.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_subawards").desc(), F.col("document_number").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "document_number", "n_subawards", "total_amount")


def subaward_amount_outliers(subaward_current: DataFrame, min_tuples: int = 8, fence: float = 3.0) -> DataFrame:
    """Subawards whose amount lies beyond ``fence`` interquartile ranges of their award's quartiles.

    Quartiles are exact, with linear interpolation between order statistics, and are
    ranked with ``exact_quantiles`` so the largest award is never sorted in one task.
    """
    from ledgerloom.operators.windows import exact_quantiles

    tuples = (
        subaward_current.where(F.col("document_number").isNotNull() & F.col("subaward_amount").isNotNull())
        .select("document_number", "subaward_number", "subaward_amount").distinct()
    )
    stats = (
        exact_quantiles(tuples, "document_number", "subaward_amount", [0.25, 0.75])
        .where(F.col("n") >= min_tuples)
        .select("document_number", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    )
    joined = tuples.join(stats, ["document_number"], "inner")
    iqr = F.col("q3") - F.col("q1")
    outlier = (F.col("subaward_amount") > F.col("q3") + fence * iqr) | (F.col("subaward_amount") < F.col("q1") - fence * iqr)
    return joined.where(outlier).select("document_number", "subaward_number", "subaward_amount", "q1", "q3")


def approx_subawardee_counts(subaward_current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct subawardees per country of performance (HyperLogLog++)."""
    from ledgerloom.operators.sketches import approx_distinct

    rows = subaward_current.where(F.col("subaward_pop_country_name").isNotNull())
    return rows.groupBy("subaward_pop_country_name").agg(
        approx_distinct("subawardee_name", relative_error).alias("approx_subawardees")
    )


def subaward_amount_quantiles(subaward_current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of subaward amounts per managing organization."""
    from ledgerloom.operators.sketches import approx_quantiles

    rows = subaward_current.distinct().where(F.col("subaward_amount").isNotNull())
    grouped = rows.groupBy("managing_organization").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("subaward_amount", [0.5, 0.9], accuracy).alias("__q")
    )
    return grouped.select("managing_organization", "n", F.col("__q")[0].alias("median"), F.col("__q")[1].alias("p90"))


def approx_top_subawardees(subaward_current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subawardees named on the most rows, estimated in one pass."""
    from ledgerloom.operators.sketches import heavy_hitters

    top = heavy_hitters(subaward_current, "subawardee_name", k)
    return top.select("rank", F.col("value").alias("subawardee_name"), "est_count")


REVIEW_SAMPLE_COLUMNS = [
    "cor_aor_name", "managing_organization", "document_number", "subaward_number", "subaward_amount",
    "subaward_action_date", "subawardee_name",
]


def review_sample(queue: DataFrame, fraction: float = 0.1, seed: int = 20230701) -> DataFrame:
    """A reproducible random sample of the new-subaward queue for a second reviewer."""
    from ledgerloom.operators.sketches import bernoulli_sample

    return bernoulli_sample(queue, fraction, seed).select(*REVIEW_SAMPLE_COLUMNS)


def subawardee_award_components(subaward_current: DataFrame) -> DataFrame:
    """Groups of awards linked, directly or through chains, by shared subawardees."""
    from ledgerloom.operators.graph import connected_components

    awards = subaward_current.where(F.col("document_number").isNotNull()).select("document_number").distinct()
    links = (
        subaward_current.where(F.col("document_number").isNotNull() & F.col("subawardee_name").isNotNull())
        .select("document_number", "subawardee_name").distinct()
    )
    # Award nodes sort before subawardee nodes, so a component's smallest id is an award.
    edges = links.select(
        F.concat(F.lit("A:"), "document_number").alias("src"), F.concat(F.lit("S:"), "subawardee_name").alias("dst")
    ).unionByName(awards.select(F.concat(F.lit("A:"), "document_number").alias("src"), F.concat(F.lit("A:"), "document_number").alias("dst")))
    labels = connected_components(edges)
    award_labels = labels.where(F.col("node").startswith("A:")).select(
        F.expr("substring(node, 3)").alias("document_number"), F.expr("substring(component, 3)").alias("component")
    )
    sizes = award_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return award_labels.join(sizes, "component").select("document_number", "component", "component_size")


def subaward_officer_mismatch(subaward_current: DataFrame, subaward_history: DataFrame) -> DataFrame:
    """Awards whose officers in the current file differ from the officers the history records.

    Per award present in both files, the distinct non-NULL officer names of each side
    (a handful per award) are compared as sets; awards whose sets differ are listed with
    both sets sorted and joined by '; '.
    """
    current = subaward_current.groupBy("document_number").agg(
        F.sort_array(F.collect_set("cor_aor_name")).alias("__c")
    )
    history = subaward_history.groupBy(F.col("contract_piid").alias("document_number")).agg(
        F.sort_array(F.collect_set("cto_aor_person_nm")).alias("__h")
    )
    both = current.join(history, ["document_number"], "inner").where(F.col("__c") != F.col("__h"))
    return both.select(
        "document_number",
        F.array_join("__c", "; ").alias("current_officers"),
        F.array_join("__h", "; ").alias("history_officers"),
        F.size(F.array_except("__c", "__h")).alias("n_only_current"),
        F.size(F.array_except("__h", "__c")).alias("n_only_history"),
    )
