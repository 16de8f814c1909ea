"""ledgerloom: reconciliation of budget, award, subaward, plan and travel extracts on Spark.

The library is a set of plain functions from DataFrames to DataFrames (usable with
``DataFrame.transform``) plus job functions that read the named input tables from a
folder, run one report and, where the report is published, write it.

Layout:

- ``ledgerloom.functions``: column expressions (rule lists, strict if-else, lenient
  integer parsing, date parsing, text cleaning, regex tests).
- ``ledgerloom.operators``: table operators (null-safe joins, strict aggregates,
  ordered lists, first row per key, duplicate flags, prefix sums, sketches,
  connected components, reshaping).
- ``ledgerloom.sources``: readers and writers (tables, delimited extracts,
  workbook folders, snapshots, append logs, raw landing area).
- ``ledgerloom.plans``: the reports themselves, one module per subject area.
- ``ledgerloom.streaming``: incremental versions of the subaward and award jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
