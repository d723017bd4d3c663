"""One event against the stored row: the relational path of the ordered update.

A film named by exactly one event (one import entry or one direct edit)
needs no ordering: its outcome follows from that event and the stored row
alone.  This module states the same rules as `operators.fold` as Column
expressions, so such films never leave the JVM; only films with two or more
events take the sequential path.  The output has the fold's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.rules import rating_in_range
from bulkmerge.functions.status import initial_status, next_status
from bulkmerge.spec import STATUSES

KIND_EDIT = 2
_FIELDS = ("title", "description", "rating", "subscriber_emails")


def _differs(new: dict[str, Column], old: dict[str, Column]) -> Column:
    out = F.lit(False)
    for k in ("title", "description", "rating", "subscriber_emails", "publishing_status"):
        out = out | ~new[k].eqNullSafe(old[k])
    return out


def _breaks(row: dict[str, Column]) -> Column:
    r = row["rating"]
    return (
        row["title"].isNull() | row["tb"]
        | row["description"].isNull() | row["db"]
        | r.isNull() | ~rating_in_range(r)
        | row["publishing_status"].isNull() | ~row["publishing_status"].isin(*STATUSES)
    )


def apply_single_events(events: DataFrame, films: DataFrame) -> DataFrame:
    """Outcome rows ('E') and final-state rows ('F') for films named by one event.

    `events` carries the fold's event columns (one row per film id);
    `films` is the stored catalogue.
    """
    stored = films.select(
        "id",
        F.lit(True).alias("_hit"),
        *[F.col(k).alias(f"_s_{k}") for k in _FIELDS],
        F.col("publishing_status").alias("_s_publishing_status"),
        F.col("created_at").alias("_s_created_at"),
        F.col("updated_at").alias("_s_updated_at"),
    )
    j = events.join(stored, "id", "left")
    exists = F.col("_hit").isNotNull()
    old = {k: F.col(f"_s_{k}") for k in _FIELDS + ("publishing_status",)}
    old_tb = F.coalesce(F.col("_s_title").rlike(r"(?U)^\s*$"), F.lit(False))
    old_db = F.coalesce(F.col("_s_description").rlike(r"(?U)^\s*$"), F.lit(False))
    is_edit = F.col("kind") == KIND_EDIT
    t = F.col("app_t")

    patched = {k: F.coalesce(F.col(k), old[k]) for k in _FIELDS}
    import_status = F.when(exists, next_status(old["publishing_status"], F.col("published"))).otherwise(
        initial_status(F.col("published"))
    )
    edit_status = F.when(F.col("published").eqNullSafe(True), F.lit("published")).otherwise(
        F.when(exists, old["publishing_status"]).otherwise(F.lit("unpublished"))
    )
    status = F.when(is_edit, edit_status).otherwise(import_status)
    new = {k: F.when(exists, patched[k]).otherwise(F.col(k)) for k in _FIELDS}
    new["publishing_status"] = status
    new["tb"] = F.when(F.col("title").isNotNull(), F.col("tb")).otherwise(
        F.when(exists, old_tb).otherwise(F.lit(False))
    )
    new["db"] = F.when(F.col("description").isNotNull(), F.col("db")).otherwise(
        F.when(exists, old_db).otherwise(F.lit(False))
    )
    changed = _differs(new, old)

    import_action = (
        F.when(~exists, F.when(F.col("vn"), "insert").otherwise("reject"))
        .when(~F.col("rok"), "reject")
        .when(changed, "update")
        .otherwise("unchanged")
    )
    edit_action = (
        F.when(_breaks(new), "refused")
        .when(~exists, "created")
        .when(changed, "edited")
        .otherwise("unchanged")
    )
    action = F.when(is_edit, edit_action).otherwise(import_action)
    writes = action.isin("insert", "update", "created", "edited", "refused")
    created = F.when(exists, F.col("_s_created_at")).otherwise(t)
    updated = F.when(action.isin("insert", "update", "created", "edited"), t).otherwise(F.col("_s_updated_at"))

    judged = j.select(
        "*",
        action.alias("_action"),
        *[new[k].alias(f"_n_{k}") for k in _FIELDS + ("publishing_status",)],
        created.alias("_n_created_at"),
        updated.alias("_n_updated_at"),
    )
    act = F.col("_action")
    post = {k: F.when(writes, F.col(f"_n_{k}")) for k in _FIELDS + ("publishing_status", "created_at", "updated_at")}
    entry_rows = judged.select(
        F.lit("E").alias("out"), "id", "app_id", "import_id", "kind", "app_seq", "app_t", "batch_index",
        "entry_index", act.alias("action"), F.lit(None).cast("string").alias("reason"),
        exists.alias("pre_exists"),
        F.col("title").isNotNull().alias("has_title"),
        F.col("description").isNotNull().alias("has_description"),
        F.col("rating").alias("entry_rating"),
        *[post[k].alias(k) for k in _FIELDS[:3]],
        post["publishing_status"].alias("publishing_status"),
        post["subscriber_emails"].alias("subscriber_emails"),
        post["created_at"].alias("created_at"),
        post["updated_at"].alias("updated_at"),
    )
    applied = act.isin("insert", "update", "created", "edited")
    final = {
        k: F.when(applied, F.col(f"_n_{k}")).otherwise(F.col(f"_s_{k}"))
        for k in _FIELDS + ("publishing_status", "created_at", "updated_at")
    }
    final_rows = judged.filter(exists | act.isin("insert", "created")).select(
        F.lit("F").alias("out"), "id",
        *[F.lit(None).cast(tp).alias(c) for c, tp in (
            ("app_id", "string"), ("import_id", "string"), ("kind", "int"), ("app_seq", "bigint"),
            ("app_t", "timestamp_ntz"), ("batch_index", "bigint"), ("entry_index", "bigint"),
            ("action", "string"), ("reason", "string"), ("pre_exists", "boolean"), ("has_title", "boolean"),
            ("has_description", "boolean"), ("entry_rating", "decimal(2,1)"),
        )],
        final["title"].alias("title"), final["description"].alias("description"), final["rating"].alias("rating"),
        final["publishing_status"].alias("publishing_status"),
        final["subscriber_emails"].alias("subscriber_emails"),
        final["created_at"].alias("created_at"), final["updated_at"].alias("updated_at"),
    )
    return entry_rows.unionByName(final_rows)
