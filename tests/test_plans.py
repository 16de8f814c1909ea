"""Physical plans: pushed-down filters, pruned columns, no row-at-a-time Python, bounded joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerloom import jobs
from ledgerloom.plans import budget, subawards
from ledgerloom.sources.tables import Tables
from tests.conftest import data_dir

# Reports whose plans are checked (published ones are planned before their write).
REPORTS = [
    "obligation_areas", "award_master", "coding_audit", "budget_partner_view", "mechanism_areas",
    "tbd_mechanisms_by_cycle", "plan_status_enriched", "plan_status_summary", "new_awards", "subaward_changes",
    "late_reported_subawards", "subaward_cumulative_by_award", "subaward_amount_outliers", "top_awards_by_subawards",
    "officer_review_load", "vendor_name_variants", "award_plan_reconciliation", "review_sample",
]
# Only one-row aggregates may be attached by a nested-loop join.
SCALAR_ATTACH = {"award_master", "coding_audit", "late_reported_subawards"}
# Windows without a partition only rank the few rows kept by a top-k limit.
TOP_K = {"top_awards_by_subawards"}


def plan_text(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    t = Tables(spark, data_dir("sf0.01"))
    text = plan_text(budget.budget_duns_profile(t.budget_lines), "formatted")
    assert "ReadSchema: struct<planning_cycle:string,prime_partner_duns:string>" in text
    assert "PushedFilters: [IsNotNull(planning_cycle)" in text
    text = plan_text(subawards.new_subawards(t.subaward_current, t.subaward_history), "formatted")
    assert "StringContains(managing_organization,GH/)" in text
    assert "EqualTo(multiple_gh_offices,true)" in text


@pytest.mark.parametrize("report", REPORTS)
def test_plan_shape(spark, report):
    text = plan_text(getattr(jobs, report)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text
    if report != "coding_audit":
        assert "ArrowEvalPython" not in text
    if report not in SCALAR_ATTACH:
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    if report not in TOP_K:
        for line in text.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), line
