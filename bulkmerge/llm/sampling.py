"""Splits and bounded samples of labelled rows for the models trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its doc_id as text; rows without a doc_id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def at_most(rows: DataFrame, limit: int, *key: str) -> DataFrame:
    """All `rows` if they are at most `limit`, else about `limit` of them, chosen by a hash of `key`."""
    parts = -(-rows.count() // limit)
    return rows if parts <= 1 else rows.filter(F.pmod(F.xxhash64(*key), F.lit(parts)) == 0)
