"""Which batches an entry voids: the fatal-batch resolution of sequential imports.

A batch is fatal when it holds a type error, a valid entry without id, or two
or more valid entries for an id absent before the batch.  A fatal batch and
all later batches of its import change nothing.  Whether an id is absent
depends on earlier batches of every import, and whether those ran depends on
their own fatality, so the set of fatal batches is the fixpoint of

    fatal = static_fatal  U  { B : some id has >= 2 new-valid entries in B and
                                   no earlier live batch could have created it }

Every batch depends only on strictly earlier batches, so the fixpoint is
unique; iterating from the static set grows it monotonically to that
fixpoint.  Only candidate ids (those with a repeated new-valid entry in one
batch and absent from the catalogue) and their creating batches take part,
so each round works on a small table, never on all entries.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkmerge.session import work_dir

ORDER_COLS = ["app_t", "kind", "app_seq", "app_id", "batch_index"]


def batch_order():
    """Sort key of a batch among all batches of all applications."""
    return F.struct(*[F.col(c) for c in ORDER_COLS])


def resolve_fatal_batches(events: DataFrame, film_ids: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return (first_fatal, fatal_keys, cached).

    first_fatal: app_id, fatal_batch -- the lowest fatal batch of each
    application that stops at fatal entries (quarantine = false).
    fatal_keys: app_id, batch_index, id -- ids whose repeated new-valid entries
    make that batch fatal.
    cached: the tables kept in memory for both, for the caller to release.

    `events` carries app_id, app_t, kind, app_seq, quarantine, batch_index,
    id, type_error and vn (valid as a new film; for direct edits: would
    create a valid film).
    """
    stopping = events.filter(~F.col("quarantine") & (F.col("kind") != 2))
    static = (
        stopping.filter(F.col("type_error") | (F.col("id").isNull() & F.col("vn")))
        .select("app_id", "batch_index")
        .distinct()
    )
    new_valid = (
        events.filter(F.col("id").isNotNull() & ~F.col("type_error") & F.col("vn"))
        .groupBy("id", *ORDER_COLS, "quarantine")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bord", batch_order())
    )
    new_valid = new_valid.persist(StorageLevel.MEMORY_AND_DISK)
    # Only the few ids that some batch repeats are looked up in the catalogue.
    candidates = (
        new_valid.filter(~F.col("quarantine") & (F.col("kind") != 2) & (F.col("n") >= 2))
        .select("id", "app_id", "batch_index", "bord")
        .join(film_ids, "id", "left_anti")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cand_ids = candidates.select("id").distinct()
    relevant = new_valid.join(cand_ids, "id", "left_semi")
    # Batches that may be voided: a creator only if its application did not stop before it.
    dynamic_creators = relevant.filter(~F.col("quarantine") & (F.col("kind") != 2)).select(
        "id", "app_id", "batch_index", "bord"
    )
    # Line batches with exactly one new-valid entry, and valid creating edits, always run.
    static_creators = relevant.filter(
        (F.col("kind") == 2) | (F.col("quarantine") & (F.col("n") == 1))
    ).select("id", "bord")
    if candidates.isEmpty():
        new_valid.unpersist()
        fatal_keys = candidates.select("app_id", "batch_index", "id").limit(0)
        return _first_fatal(static), fatal_keys, [candidates]
    work_dir(events.sparkSession)
    dynamic_creators = dynamic_creators.persist(StorageLevel.MEMORY_AND_DISK)
    static_creators = static_creators.persist(StorageLevel.MEMORY_AND_DISK)
    static = static.persist(StorageLevel.MEMORY_AND_DISK)
    fatal = static
    size = fatal.count()
    while True:
        first = _first_fatal(fatal)
        live = (
            dynamic_creators.join(first, "app_id", "left")
            .filter(F.col("fatal_batch").isNull() | (F.col("batch_index") < F.col("fatal_batch")))
            .select("id", "bord")
        )
        earliest = live.unionByName(static_creators).groupBy("id").agg(F.min("bord").alias("first_creator"))
        fatal_keys = (
            candidates.join(earliest, "id", "left")
            .filter(F.col("first_creator").isNull() | (F.col("first_creator") >= F.col("bord")))
            .select("app_id", "batch_index", "id")
        )
        grown = static.unionByName(fatal_keys.select("app_id", "batch_index")).distinct()
        # A reliable checkpoint keeps each round's lineage short and survives executor loss.
        grown = grown.checkpoint(eager=True)
        new_size = grown.count()
        if new_size == size:
            fatal_keys = fatal_keys.persist(StorageLevel.MEMORY_AND_DISK)
            cached = [new_valid, candidates, dynamic_creators, static_creators, static, fatal_keys]
            return _first_fatal(grown), fatal_keys, cached
        fatal, size = grown, new_size


def _first_fatal(fatal: DataFrame) -> DataFrame:
    return fatal.groupBy("app_id").agg(F.min("batch_index").alias("fatal_batch"))
