"""Learned suggestions where the rule lists give no answer.

- ``partner_type_model``: learns whether a mechanism's partner is local or
  international from its budget attributes (agency, unit, organization type,
  indigenous flag, record type, funding category, funding) and suggests a
  type for mechanisms whose looked-up type is TBD, 'TBD Local' or missing.
- ``mechanism_status_model``: learns the final mechanism status from the three tracker
  answers and plan attributes, and suggests a status for plan lines where the rules
  resolve none.

Both are Spark ML pipelines (string indexing, one-hot encoding, multinomial logistic
regression) trained and applied as distributed jobs. ``held_out_split`` assigns rows
to training or evaluation by a hash of a stable key, so the split is reproducible and
the same mechanism never lands on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.budget import PARTNER_KEYS, enriched_lines
from ledgerloom.plans.operating_plan import plan_status_tracker_full
from ledgerloom.session import materialize

UNDECIDED_PARTNER_TYPES = ["TBD", "TBD Local"]  # as good as missing; all other types are known
PARTNER_FEATURES = [
    "funding_agency", "ou_type", "ou_designation", "partner_org_type", "is_indigenous_partner", "record_type",
    "funding_category",
]
STATUS_FEATURES = [
    "mechanism_status_all_hp", "mechanism_status_all_hp_2020_2022", "mechanism_status_apr2023", "usaid_bureau",
    "account", "staffing_or_operations", "tbd_flag", "cross_bureau_im", "operating_unit",
]


def held_out_split(df: DataFrame, key: Sequence[str], fraction: float = 0.2, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows whose key hashes below ``fraction`` are held out."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(10_000)) / 10_000.0
    return df.where(u >= fraction), df.where(u < fraction)


def _pipeline(features: Sequence[str], numeric: Sequence[str], label: str, reg: float = 0.02) -> Pipeline:
    indexed = [f"{c}__i" for c in features]
    encoded = [f"{c}__v" for c in features]
    stages = [
        StringIndexer(inputCols=list(features), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(numeric), outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50, family="multinomial"),
    ]
    return Pipeline(stages=stages)


def _text_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit("<missing>")).alias(f"{c}__t") for c in features])


def _predicted_label(model: PipelineModel, scored: DataFrame, out: str) -> DataFrame:
    labels = model.stages[2].labels
    return IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)


# ---- partner type -----------------------------------------------------------------

def partner_training_rows(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    """One row per (cycle, unit, mechanism, agency, partner) line group with features and looked-up type."""
    lines = enriched_lines(budget_lines, operating_units, partner_types)
    grouped = lines.groupBy(*PARTNER_KEYS, "partner_type_from_mech_file").agg(
        *[F.min(c).alias(c) for c in PARTNER_FEATURES if c not in PARTNER_KEYS],
        F.log1p(F.greatest(F.coalesce(F.sum("total_planned_funding"), F.lit(0.0)), F.lit(0.0))).alias("log_funding"),
    )
    return grouped


def _known_partner_type() -> Column:
    return F.coalesce(~F.col("partner_type_from_mech_file").isin(UNDECIDED_PARTNER_TYPES), F.lit(False))


def fit_partner_type(rows: DataFrame) -> PipelineModel:
    labeled = _text_features(rows.where(_known_partner_type()), PARTNER_FEATURES)
    # Strong regularization: with little signal the model falls back to the class prior.
    return _pipeline([f"{c}__t" for c in PARTNER_FEATURES], ["log_funding"], "partner_type_from_mech_file", reg=0.2).fit(labeled)


def partner_type_model(budget_lines: DataFrame, operating_units: DataFrame, partner_types: DataFrame) -> DataFrame:
    """Suggested partner type for mechanisms whose type is TBD or missing."""
    # Written once to the checkpoint folder: fitting and scoring both read it.
    rows = materialize(partner_training_rows(budget_lines, operating_units, partner_types), "partner-rows")
    model = fit_partner_type(rows)
    unknown = rows.where(~_known_partner_type())
    scored = _predicted_label(model, model.transform(_text_features(unknown, PARTNER_FEATURES)), "suggested_partner_type")
    return scored.select(
        *PARTNER_KEYS, "partner_type_from_mech_file", "suggested_partner_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


# ---- mechanism status ---------------------------------------------------------------

def status_rows(enriched: DataFrame) -> DataFrame:
    return plan_status_tracker_full(enriched).withColumn("cross_bureau_im", F.col("cross_bureau_im").cast("string"))


def fit_mechanism_status(rows: DataFrame) -> PipelineModel:
    labeled = _text_features(rows.where(F.col("status_final").isNotNull()), STATUS_FEATURES)
    return _pipeline([f"{c}__t" for c in STATUS_FEATURES], [], "status_final").fit(labeled)


def mechanism_status_model(enriched: DataFrame) -> DataFrame:
    """Suggested final status for plan lines where the rule list resolves none."""
    rows = materialize(status_rows(enriched), "status-rows")
    model = fit_mechanism_status(rows)
    open_rows = rows.where(F.col("status_final").isNull())
    scored = _predicted_label(model, model.transform(_text_features(open_rows, STATUS_FEATURES)), "suggested_status")
    return scored.select(
        "im_number", "operating_unit", "account", "spsd_area", "award_number", "mechanism_status_all_hp",
        "mechanism_status_all_hp_2020_2022", "mechanism_status_apr2023", "tbd_flag", "suggested_status",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy(model: PipelineModel, rows: DataFrame, features: Sequence[str], label: str) -> float:
    """Share of correctly predicted labels on rows the model has not seen."""
    scored = _predicted_label(model, model.transform(_text_features(rows, features)), "__p")
    return scored.agg(F.avg((F.col("__p") == F.col(label)).cast("double"))).first()[0] or 0.0
