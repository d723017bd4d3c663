"""The catalogue as import entries that rebuild it from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.rules import rating_in_range
from bulkmerge.functions.text import canonical_uuid, hashed_uuid
from bulkmerge.spec import STATUSES

#: Entries per exported request body, on average.
BODY_ENTRIES = 10_000
_FIELDS = ["id", "title", "description", "rating", "published", "subscriber_emails"]


def with_obstacle(films: DataFrame) -> DataFrame:
    """Add `reason`: why an import could not restore a film as it is, NULL if it can."""
    status = F.col("publishing_status")
    reason = (
        F.when(~F.col("id").eqNullSafe(canonical_uuid(F.col("id"))), "id is not a canonical uuid")
        .when(F.col("title").isNull(), "no title")
        .when(F.col("description").isNull(), "no description")
        .when(F.col("rating").isNull(), "no rating")
        .when(~rating_in_range(F.col("rating")), "rating out of range")
        .when(status.isNull() | ~status.isin(*STATUSES), "unknown status")
        .when(F.exists("subscriber_emails", lambda e: e.isNull()), "null among subscribers")
    )
    return films.withColumn("reason", reason)


def import_entries(films: DataFrame) -> DataFrame:
    """Entries of import 1, which creates the films, and of import 2, which archives published ones."""
    able = with_obstacle(films).filter(F.col("reason").isNull())
    first = able.select(F.lit(1).alias("import_no"), "id", "title", "description", "rating",
                        (F.col("publishing_status") != "unpublished").alias("published"), "subscriber_emails")
    second = able.filter(F.col("publishing_status") == "archived").select(
        F.lit(2).alias("import_no"), "id",
        *[F.lit(None).cast(able.schema[c].dataType).alias(c) for c in ("title", "description", "rating")],
        F.lit(False).alias("published"), F.lit(None).cast("array<string>").alias("subscriber_emails"))
    return first.unionByName(second).withColumn("element", F.to_json(F.struct(*_FIELDS)))


def request_bodies(entries: DataFrame, bodies: int) -> DataFrame:
    """The entries as JSON arrays, `bodies` per import at most; those of import 1 are dated before those of import 2."""
    part = F.pmod(F.xxhash64("id"), F.lit(bodies))
    arrays = entries.groupBy("import_no", part.alias("part")).agg(F.collect_list("element").alias("elements"))
    return arrays.select(
        hashed_uuid(F.lit("export"), F.col("import_no"), F.col("part")).alias("import_id"),
        (F.current_timestamp() + F.make_dt_interval(secs=F.col("import_no"))).cast("timestamp_ntz").alias("received_at"),
        F.concat(F.lit("["), F.array_join("elements", ","), F.lit("]")).alias("body"),
    )
