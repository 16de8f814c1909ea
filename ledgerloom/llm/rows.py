"""Joining per-document findings back to documents.

Tables of documents may repeat a ``doc_id`` or lack it. A row is therefore known by its id
and a hash of its text; rows equal in both get equal findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def text_key() -> Column:
    """Hash that tells rows of one ``doc_id`` apart (NULL and empty texts are one)."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, text) of every row."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, else as it is.

    It is counted here, so it should be written out already, and its rows should be short.
    """
    return F.broadcast(small) if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else small


def join_findings(documents: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents with findings that carry (doc_id, text_key, ...), at most one per row.

    ``findings`` should be written out already: it is counted here and broadcast only up to
    ``BROADCAST_ROWS`` rows. Its columns must not clash with those of the documents.
    """
    found = findings.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    found = bounded_broadcast(found)
    same = documents["doc_id"].cast("long").eqNullSafe(found["_doc_id"]) & (text_key() == found["_text_key"])
    return documents.join(found, same, how).drop("_doc_id", "_text_key")
