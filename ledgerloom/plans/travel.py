"""Travel extract reports: the dated all-text snapshot and trip counts.

A travel extract has one row per trip with the benefiting country, the destination and
a purpose category, all kept as text. Its file name ends in the extract date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import date_from_name_suffix

TRIP_COLUMNS = ["benefitting_country", "destination", "purpose_category"]

# Purpose category of conference travel, which is expected to leave the benefiting country.
CONFERENCE_PURPOSE = "B. Conference/Meeting/Workshop Attendance and Presenting"


def travel_snapshot(trips: DataFrame, file_stem: str) -> DataFrame:
    """All-text trips stamped with the date at the end of the extract's file name."""
    text = [F.col(c).cast("string").alias(c) for c in TRIP_COLUMNS]
    return trips.select(*text, date_from_name_suffix(F.lit(file_stem), strip_extension=False).alias("update_date"))


def travel_country_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("benefitting_country").agg(F.count(F.lit(1)).alias("n"))


def away_trips(trips: DataFrame, conference_purpose: str = CONFERENCE_PURPOSE) -> DataFrame:
    """Trips to somewhere other than the benefiting country, conference travel left out."""
    b, d, p = F.col("benefitting_country"), F.col("destination"), F.col("purpose_category")
    keep = b.isNotNull() & d.isNotNull() & (b != d) & p.isNotNull() & (p != conference_purpose)
    return trips.where(keep)


def travel_mismatch(trips: DataFrame, conference_purpose: str = CONFERENCE_PURPOSE) -> DataFrame:
    """Number of such trips per pair of countries."""
    return away_trips(trips, conference_purpose).groupBy("benefitting_country", "destination").agg(F.count(F.lit(1)).alias("n"))


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """All trips of a folder of landed extracts, as text, each with the date in the name of its own file."""
    trips = spark.read.parquet(folder).select(*TRIP_COLUMNS, F.col("_metadata.file_name").alias("file_name"))
    text = [F.col(c).cast("string").alias(c) for c in TRIP_COLUMNS]
    return trips.select(*text, date_from_name_suffix("file_name").alias("update_date"))


def travel_folder_report(trips: DataFrame, conference_purpose: str = CONFERENCE_PURPOSE) -> DataFrame:
    """The trips of ``travel_mismatch``, counted apart for every extract date."""
    return away_trips(trips, conference_purpose).groupBy("update_date", "benefitting_country", "destination").agg(F.count(F.lit(1)).alias("n"))
