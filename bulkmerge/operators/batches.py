"""Positional batches of an import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_of(entry_index: Column, size) -> Column:
    """(entry_index - 1) floor-divided by size, so batch 0 holds indexes 1 to size."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    offset = entry_index - 1
    return ((offset - F.pmod(offset, size_col)) / size_col).cast("bigint")


def assign_batches(entries: DataFrame, size=10000) -> DataFrame:
    """Disjoint batches: every entry lands in exactly one batch."""
    return entries.withColumn("batch_index", batch_of(F.col("entry_index"), size))


def assign_overlapping_batches(entries: DataFrame, size) -> DataFrame:
    """Batches that share their boundary entry with the previous batch.

    Batch b holds indexes b*size + 1 to b*size + size + 1, so every entry at
    b*size + 1 (b >= 1) belongs to batches b - 1 and b and is applied twice.
    """
    size_col = size if isinstance(size, Column) else F.lit(size)
    own = batch_of(F.col("entry_index"), size_col)
    shared = (F.pmod(F.col("entry_index") - 1, size_col) == 0) & (own >= 1)
    batches = F.when(shared, F.array(own - 1, own)).otherwise(F.array(own))
    return entries.withColumn("batch_index", F.explode(batches))


def plan_batches(counts: DataFrame, size=10000) -> DataFrame:
    """Index ranges of each import's batches: ceil(n / size) rows, none when n = 0."""
    n = F.col("entry_count").cast("bigint")
    n_batches = ((n + size - 1) / size).cast("bigint")
    return (
        counts.filter(n > 0)
        .select(
            "import_id",
            n.alias("n"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_batches - 1)).alias("batch_index"),
        )
        .select(
            "import_id",
            "batch_index",
            (F.col("batch_index") * size + 1).alias("first_index"),
            F.least((F.col("batch_index") + 1) * size, F.col("n")).alias("last_index"),
        )
    )
