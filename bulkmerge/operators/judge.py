"""Entries judged alone against the stored catalogue, one relational step at a time.

These operators explain the import's decisions entry by entry: each entry is
compared with the catalogue as given, never with other entries or imports.
The sequential import (`plans.engine`) makes the same decisions against the
rows as they stand before each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkmerge.functions.rules import broken_import_rules, entry_is_valid, error_message
from bulkmerge.functions.status import initial_status, next_status

OLD = {
    "title": "old_title",
    "description": "old_description",
    "rating": "old_rating",
    "publishing_status": "old_status",
    "subscriber_emails": "old_subscriber_emails",
}


def match_existing(entries: DataFrame, films: DataFrame) -> DataFrame:
    """Left-join entries to the stored film with the same canonical id; a NULL id never matches."""
    stored = films.select("id", F.lit(True).alias("_hit"), *[F.col(k).alias(v) for k, v in OLD.items()])
    joined = entries.join(stored, "id", "left")
    return joined.withColumn("already_exists", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def judged(entries: DataFrame, films: DataFrame) -> DataFrame:
    """match_existing plus is_valid, patched values, next status and is_changed."""
    m = match_existing(entries, films)
    valid = entry_is_valid(F.col("already_exists"), F.col("title"), F.col("description"), F.col("rating"))
    m = m.withColumn("is_valid", valid)
    for field in ("title", "description", "rating", "subscriber_emails"):
        m = m.withColumn(f"new_{field}", F.coalesce(F.col(field), F.col(OLD[field])))
    m = m.withColumn("new_status", next_status(F.col("old_status"), F.col("published")))
    changed = (
        ~F.col("new_title").eqNullSafe(F.col("old_title"))
        | ~F.col("new_description").eqNullSafe(F.col("old_description"))
        | ~F.col("new_rating").eqNullSafe(F.col("old_rating"))
        | ~F.col("new_subscriber_emails").eqNullSafe(F.col("old_subscriber_emails"))
        | ~F.col("new_status").eqNullSafe(F.col("old_status"))
    )
    return m.withColumn("is_changed", F.col("already_exists") & changed)


def explain_errors(judged_entries: DataFrame) -> DataFrame:
    """One row per broken import rule of each invalid entry, in rule order."""
    rules = broken_import_rules(F.col("already_exists"), F.col("title"), F.col("description"), F.col("rating"))
    ex = judged_entries.filter(~F.col("is_valid")).select(
        "import_id", "entry_index", F.explode(rules).alias("r")
    )
    return ex.select(
        "import_id",
        "entry_index",
        F.col("r.rule_order").cast("int").alias("rule_order"),
        error_message(F.col("entry_index"), F.col("r.text")).alias("message"),
    )


def route_entries(typed: DataFrame, films: DataFrame) -> DataFrame:
    """fatal, reject, insert, update or unchanged for each entry judged alone."""
    j = judged(typed, films)
    action = (
        F.when(F.col("type_error"), "fatal")
        .when(F.col("is_valid") & F.col("id").isNull(), "fatal")
        .when(~F.col("is_valid"), "reject")
        .when(~F.col("already_exists"), "insert")
        .when(F.col("is_changed"), "update")
        .otherwise("unchanged")
    )
    return j.select("import_id", "entry_index", action.alias("action"))


def pick_one_per_key(judged_batched: DataFrame) -> DataFrame:
    """Among changing valid entries of one (import, batch, id), the highest entry_index wins.

    Each window holds at most one batch's entries for one id, so its size is
    bounded by the batch size however hot the id is.
    """
    cands = judged_batched.filter(
        ~F.col("type_error") & F.col("is_valid") & F.col("already_exists") & F.col("is_changed")
    )
    w = Window.partitionBy("import_id", "batch_index", "id")
    return cands.select(
        "import_id", "batch_index", "entry_index", "id",
        (F.col("entry_index") == F.max("entry_index").over(w)).alias("winner"),
    )


def upsert_batch(judged_batched: DataFrame) -> DataFrame:
    """Rows each batch writes when applied alone to the stored catalogue."""
    j = judged_batched
    new_valid = F.col("is_valid") & ~F.col("already_exists") & F.col("id").isNotNull()
    per_id = Window.partitionBy("import_id", "batch_index", "id")
    j = j.withColumn("new_valid_per_id", F.sum(F.when(new_valid, 1).otherwise(0)).over(per_id))
    fatal_entry = (
        F.col("type_error")
        | (F.col("is_valid") & F.col("id").isNull())
        | (new_valid & (F.col("new_valid_per_id") >= 2))
    )
    fatal_batches = j.filter(fatal_entry).select("import_id", "batch_index").distinct()
    live = j.join(fatal_batches, ["import_id", "batch_index"], "left_anti")
    inserts = live.filter(new_valid).select(
        "import_id", "batch_index", "id", F.lit("insert").alias("action"),
        "title", "description", "rating",
        initial_status(F.col("published")).alias("publishing_status"),
        "subscriber_emails",
    )
    cands = live.filter(F.col("is_valid") & F.col("already_exists") & F.col("is_changed"))
    w = Window.partitionBy("import_id", "batch_index", "id")
    winners = cands.withColumn("_top", F.max("entry_index").over(w)).filter(F.col("entry_index") == F.col("_top"))
    updates = winners.select(
        "import_id", "batch_index", "id", F.lit("update").alias("action"),
        F.col("new_title").alias("title"), F.col("new_description").alias("description"),
        F.col("new_rating").alias("rating"), F.col("new_status").alias("publishing_status"),
        F.col("new_subscriber_emails").alias("subscriber_emails"),
    )
    return inserts.unionByName(updates)
