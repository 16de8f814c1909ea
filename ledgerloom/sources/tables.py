"""Named input tables.

Every report reads its inputs by table name from one folder of parquet files
(``<folder>/<name>.parquet``). The expected schemas are declared here so a reader can
check a landed extract before any report trusts it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREA_COLUMNS = ["agyw", "gbv", "gender_equality", "msm_tg_key_pops", "sw_key_pops", "circ", "se"]

SCHEMAS: dict[str, T.StructType] = {
    "budget_lines": _schema(
        ("line_id", L), ("planning_cycle", S), ("operating_unit", S), ("funding_agency", S), ("record_type", S),
        ("mechanism_id", L), ("mechanism_name", S), ("award_number", S), ("prime_partner_duns", S),
        ("partner_name", S), ("partner_org_type", S), ("is_indigenous_partner", S), ("initiative", S),
        ("funding_category", S), *[(c, D) for c in AREA_COLUMNS], ("applied_pipeline_amount", D),
        ("total_planned_funding", D),
    ),
    "operating_units": _schema(("operating_unit", S), ("ou_type", S), ("ou_designation", S)),
    "partner_types": _schema(
        ("operating_unit", S), ("planning_cycle", S), ("mechanism_id", L), ("funding_agency", S),
        ("partner_name", S), ("partner_type", S),
    ),
    "obligations": _schema(
        ("row_no", L), ("extract", S), ("report_parameter", S), ("document_number", S), ("vendor_name", S),
        ("program_area", S), ("program_area_name", S), ("managing_organization", S), ("cor_aor_name", S),
        ("contact", S), ("obligation_header_description", S), ("equivalent_spsd_area_code", S),
        ("original_fy", I), ("obligated_amount", D),
    ),
    "spsd_areas": _schema(("spsd_area", S), ("spsd_area_entity", S)),
    "award_register": _schema(
        ("award_number", S), ("vendor_name", S), ("managing_organization", S), ("original_coding", S),
    ),
    "subaward_history": _schema(
        ("contract_piid", S), ("co_ao_name", S), ("cto_aor_person_id", S), ("cto_aor_person_nm", S),
        ("vendor_name", S), ("obligated", D), ("subaward_number", S), ("subaward_amount", D),
        ("subaward_action_date", DT), ("subawardee_name", S), ("subawardee_country_name", S),
        ("subaward_pop_country_name", S), ("subaward_description", S), ("cto_aor_person_id_pa_office", S),
    ),
    "subaward_current": _schema(
        ("cor_aor_name", S), ("managing_organization", S), ("document_number", S),
        ("obligation_header_description", S), ("vendor_name", S), ("multiple_gh_offices", B),
        ("original_fy", I), ("subaward_number", S), ("subaward_amount", D), ("subaward_action_date", DT),
        ("subawardee_name", S), ("subaward_description", S), ("subawardee_country_name", S),
        ("subaward_pop_country_name", S),
    ),
    "plan_lines": _schema(
        ("version", S), ("operating_unit", S), ("spsd_area", S), ("account", S), ("usaid_bureau", S),
        ("im_number", S), ("implementing_mechanism", S), ("im_narrative", S), ("award_number", S),
        ("prime_partner", S), ("metrics", S), ("amount", D),
    ),
    "hp_status": _schema(
        ("operating_unit", S), ("account", S), ("im_number", L), ("staffing_or_operations", S), ("spsd_area", S),
        ("fy2022_op_current", D), ("mechanism_status_all_hp", S), ("staff_signed_all_hp", S),
        ("mechanism_status_all_hp_2020_2022", S),
    ),
    "tbd_status": _schema(
        ("im_number", L), ("account", S), ("mechanism_status_apr2023", S), ("signed_off_by_mission", S),
        ("hq_support_needed", S), ("additional_comments", S),
    ),
    "cross_bureau": _schema(("im_number", L), ("mechanism", S), ("managing_gh_entity", S)),
    "award_reference_runs": _schema(
        ("row_no", L), ("run_date", DT), ("document_number", S), ("vendor_name", S), ("managing_organization", S),
        ("cor_aor_name", S), ("obligation_header_description", S), ("multiple_spsd_area_entities", B),
        ("spsd_area_entities", S), ("as_of_date", DT), ("multiple_gh_offices", B), ("gh_office", S),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Schemas already read and checked in this process, by table path and file fingerprint.
_CHECKED: dict[tuple[str, tuple | None], T.StructType] = {}


def _fingerprint(path: str) -> tuple | None:
    """Size and modification time of a local file or folder; None for remote storage."""
    from ledgerloom.session import local_path

    local = local_path(path)
    if local is None or not os.path.exists(local):
        return None
    st = os.stat(local)
    return (st.st_size, st.st_mtime_ns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables are checked against their schema.

    The schema found on the first read is remembered for the same unchanged path, so
    later reads skip Spark's schema inference and read with that exact schema. Changes on
    remote storage can't be seen this way, so tables there are checked on every read.
    """
    path = table_path(folder, name)
    key = (path, _fingerprint(path))
    if key[1] is not None and key in _CHECKED:
        return spark.read.schema(_CHECKED[key]).parquet(path)
    df = spark.read.parquet(path)
    expected = SCHEMAS.get(name)
    if expected is not None:
        check_schema(df, expected, name)
    _CHECKED[key] = df.schema
    return df


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Raise when a column is missing or has another type; extra columns are allowed."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    return df


class Tables:
    """Lazy accessor for the named tables of one folder: ``Tables(spark, folder).obligations``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
