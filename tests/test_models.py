"""Learned suggestions: held-out accuracy on rows the model never saw."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.plans import models
from ledgerloom.sources.tables import Tables
from tests.conftest import data_dir


def test_partner_type_model_learns_a_real_dependency(spark):
    # Made-up mechanisms whose partner type follows the organization type 90% of the time.
    rnd = random.Random(5)
    orgs = ["Local NGO", "Host Country Government Entity", "International NGO", "Multilateral"]
    rows = []
    for m in range(600):
        org = rnd.choice(orgs)
        local = org in orgs[:2]
        if rnd.random() < 0.1:
            local = not local
        rows.append((m, "2022 COP", "OU", "USAID", f"P{m}", "Local" if local else "International", org, "No",
                     "Implementing Mechanism", "HIV", "Country", "Bilateral", float(rnd.randint(1, 10**6))))
    df = spark.createDataFrame(
        rows,
        "mechanism_id long, planning_cycle string, operating_unit string, funding_agency string, partner_name string,"
        " partner_type_from_mech_file string, partner_org_type string, is_indigenous_partner string, record_type string,"
        " funding_category string, ou_type string, ou_designation string, log_funding double",
    )
    train, test = models.held_out_split(df, ["mechanism_id"])
    model = models.fit_partner_type(train)
    assert models.accuracy(model, test, models.PARTNER_FEATURES, "partner_type_from_mech_file") >= 0.8


def test_status_model_beats_majority_class_on_held_out_plan_lines(spark):
    t = Tables(spark, data_dir("sf0.1"))
    from ledgerloom.plans import operating_plan

    enriched = operating_plan.plan_status_enriched(
        t.plan_lines, t.cross_bureau, t.spsd_areas, t.hp_status, t.tbd_status, t.award_register
    )
    rows = models.status_rows(enriched).where(F.col("status_final").isNotNull()).cache()
    train, test = models.held_out_split(rows, ["im_number", "account"])
    model = models.fit_mechanism_status(train)
    acc = models.accuracy(model, test, models.STATUS_FEATURES, "status_final")
    majority = test.groupBy("status_final").count().orderBy(F.desc("count")).first()[1] / test.count()
    assert acc > majority + 0.1


def test_suggestions_cover_every_open_row(spark):
    folder = data_dir("sf0.01")
    from ledgerloom import jobs

    suggested = jobs.partner_type_classifier(spark, folder)
    assert suggested.where(F.col("suggested_partner_type").isNull()).count() == 0
    assert set(r[0] for r in suggested.select("suggested_partner_type").distinct().collect()) .isdisjoint(models.UNDECIDED_PARTNER_TYPES)
    status = jobs.mechanism_status_classifier(spark, folder)
    assert status.where(F.col("suggested_status").isNull()).count() == 0
