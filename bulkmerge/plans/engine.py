"""Sequential application of imports and direct edits to the catalogue.

Inputs are "events": typed import entries placed in batches of an
application (one run of one import), and direct edits.  The engine

1. flags each entry (valid as new, rating in range, blank text) with Column rules,
2. resolves which batches are voided by fatal entries (`operators.fatal`),
3. classifies voided, fatal and id-less entries relationally,
4. judges films named by a single event relationally (`operators.single`) and
   folds the rest per film, in event order, together with the stored rows of
   exactly the films they name (`operators.fold`),
5. derives the snapshot, per-entry outcomes, change rows and error messages.

Untouched films never leave the anti-join: only films named by an event are
shuffled into the fold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkmerge.functions.rules import rating_in_range, rating_ok, valid_as_new
from bulkmerge.functions.text import is_blank, is_blank_text
from bulkmerge.operators.fatal import resolve_fatal_batches
from bulkmerge.operators.fold import run_fold, stored_rows
from bulkmerge.operators.hot import HOT_EVENTS, fold_hot_films, hot_films
from bulkmerge.operators.single import apply_single_events
from bulkmerge.spec import ERROR_PREFIX, FILM_COLUMNS, IMPORT_RULES

EVENT_COLUMNS = [
    "app_id", "import_id", "app_t", "kind", "app_seq", "quarantine", "batch_index", "entry_index",
    "id", "title", "description", "rating", "published", "subscriber_emails", "type_error",
]
KIND_PAYLOAD, KIND_LINE, KIND_EDIT = 0, 1, 2

OUTCOME_COLUMNS = [
    "app_id", "import_id", "kind", "app_seq", "app_t", "batch_index", "entry_index", "id",
    "action", "reason", "pre_exists", "has_title", "has_description", "entry_rating",
]
STATE_COLUMNS = ["title", "description", "rating", "publishing_status", "subscriber_emails", "created_at", "updated_at"]


def _events(df: DataFrame, app_id: Column, app_t: Column, kind: int, app_seq: Column, quarantine: bool) -> DataFrame:
    return df.select(
        app_id.alias("app_id"),
        F.col("import_id"),
        app_t.alias("app_t"),
        F.lit(kind).alias("kind"),
        app_seq.cast("bigint").alias("app_seq"),
        F.lit(quarantine).alias("quarantine"),
        F.col("batch_index").cast("bigint"),
        F.col("entry_index").cast("bigint"),
        "id", "title", "description", "rating", "published", "subscriber_emails", "type_error",
    )


def payload_events(batched: DataFrame) -> DataFrame:
    """Entries of accepted bodies (import_id, received_at, batch_index, ...): stop at fatal entries."""
    return _events(batched, F.col("import_id"), F.col("received_at"), KIND_PAYLOAD, F.lit(0), False)


def line_events(batched: DataFrame) -> DataFrame:
    """Entries of line imports (import_id, import_time, batch_index, ...): quarantine fatal entries."""
    return _events(batched, F.col("import_id"), F.col("import_time"), KIND_LINE, F.lit(0), True)


def run_events(batched: DataFrame, kind: int = KIND_PAYLOAD) -> DataFrame:
    """Entries applied by logged runs (run_id, started_at, import_id, batch_index, ...).

    Runs of bodies stop at fatal entries, runs of lines quarantine them.
    """
    app_id = F.concat(F.col("import_id"), F.lit("#"), F.col("run_id").cast("string"))
    return _events(batched, app_id, F.col("started_at"), kind, F.col("run_id"), kind == KIND_LINE)


def edit_events(edits: DataFrame) -> DataFrame:
    """Distinct direct edits with a film id, each its own event."""
    df = edits.filter(F.col("film_id").isNotNull()).select(
        F.concat(F.lit("edit#"), F.col("edit_id").cast("string")).alias("app_id"),
        F.lit(None).cast("string").alias("import_id"),
        F.col("edited_at").alias("app_t"),
        F.lit(KIND_EDIT).alias("kind"),
        F.col("edit_id").alias("app_seq"),
        F.lit(False).alias("quarantine"),
        F.lit(0).cast("bigint").alias("batch_index"),
        F.col("edit_id").alias("entry_index"),
        F.col("film_id").alias("id"),
        "title", "description", "rating", "published", "subscriber_emails",
        F.lit(False).alias("type_error"),
    )
    return df


def with_flags(events: DataFrame) -> DataFrame:
    """Add vn (valid as new / creates a valid film), rok (rating rule passes), tb, db."""
    title, desc, rating = F.col("title"), F.col("description"), F.col("rating")
    creates_valid_film = ~is_blank(title) & ~is_blank(desc) & rating.isNotNull() & rating_in_range(rating)
    vn = F.when(F.col("kind") == KIND_EDIT, creates_valid_film).otherwise(valid_as_new(title, desc, rating))
    return (
        events.withColumn("vn", F.coalesce(vn, F.lit(False)))
        .withColumn("rok", F.coalesce(rating_ok(rating), F.lit(False)))
        .withColumn("tb", F.coalesce(is_blank_text(title), F.lit(False)))
        .withColumn("db", F.coalesce(is_blank_text(desc), F.lit(False)))
    )


@dataclass
class ImportResult:
    """Everything one sequential run over the events produces."""

    snapshot: DataFrame
    outcomes: DataFrame
    changes: DataFrame
    first_fatal: DataFrame
    fold: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Free the tables kept in memory, once the results are written; later reads recompute them."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()

    def changed_films(self) -> DataFrame:
        """The final rows of the films that were inserted or changed."""
        finals = self.fold.filter(F.col("out") == "F").select(*FILM_COLUMNS)
        return finals.join(self.changes.select("id").distinct(), "id", "left_semi")

    def errors(self) -> DataFrame:
        """Messages of rejected entries, judged against the row before their batch."""
        rej = self.outcomes.filter((F.col("action") == "reject") & (F.col("kind") != KIND_EDIT))
        new = ~F.coalesce(F.col("pre_exists"), F.lit(False))
        rating = F.col("entry_rating")
        conds = (
            new & ~F.col("has_title"),
            new & ~F.col("has_description"),
            new & rating.isNull(),
            rating.isNotNull() & ~rating_in_range(rating),
        )
        items = [
            F.when(c, F.struct(F.lit(order).alias("rule_order"), F.lit(text).alias("text")))
            for c, (order, text) in zip(conds, IMPORT_RULES)
        ]
        exploded = rej.select(
            "app_id", "import_id", "app_t", "batch_index", "entry_index",
            F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("r"),
        )
        return exploded.select(
            "app_id", "import_id", "app_t", "batch_index", "entry_index",
            F.col("r.rule_order").alias("rule_order"),
            F.concat(
                F.lit(ERROR_PREFIX), F.col("entry_index").cast("string"), F.lit(": "), F.col("r.text")
            ).alias("message"),
        )

    def state_after_application(self) -> DataFrame:
        """For each (application, film) it inserted or updated, the row after that application."""
        ch = self.changes.filter(F.col("kind") != KIND_EDIT)
        latest = ch.groupBy("app_id", "import_id", "app_t", "id").agg(
            F.max_by(F.struct(*STATE_COLUMNS), F.col("batch_index")).alias("s")
        )
        return latest.select("app_id", "import_id", "app_t", "id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def apply_events(films: DataFrame, events: DataFrame, num_partitions: int | None = None,
                 relational_singles: bool = False, hot_events: int = HOT_EVENTS) -> ImportResult:
    """Apply all events to `films` in event order; see the module docstring.

    With `relational_singles`, films named by exactly one event are judged
    with Column expressions and only the others go through the ordered fold.
    That keeps those rows in the JVM but costs one more shuffle of the events
    and one more join of the catalogue, which pays off when nearly every film
    is named once (bulk loads and backfills: about 25% faster there, about
    45% slower on imports where a quarter of the films repeat).

    Films with more than `hot_events` events are cut into parts that many tasks apply (`operators.hot`).

    Which batches are void is settled first, so every entry is folded once and its outcome
    depends on no unrelated import.
    """
    ev = with_flags(events.select(*EVENT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    first_fatal, fatal_keys, cached = resolve_fatal_batches(ev, films.select("id"))
    # Once its size is known, Spark sends this small table to the entries. Joined by a shuffle, all entries of an
    # import would meet in one task.
    first_fatal = first_fatal.persist(StorageLevel.MEMORY_AND_DISK)
    first_fatal.count()
    fold, settled, counted = _fold(films, ev, first_fatal, fatal_keys, num_partitions, relational_singles,
                                   hot_events)
    finals = fold.filter(F.col("out") == "F").select(*FILM_COLUMNS)
    snapshot = films.join(finals.select("id"), "id", "left_anti").select(*FILM_COLUMNS).unionByName(finals)
    outcomes = fold.filter(F.col("out") == "E").select(*OUTCOME_COLUMNS).unionByName(settled)
    changes = fold.filter(
        (F.col("out") == "E") & F.col("action").isin("insert", "update", "created", "edited")
    ).select(
        "app_id", "import_id", "kind", "app_seq", "app_t", "batch_index", "entry_index", "id", "action",
        *STATE_COLUMNS,
    )
    return ImportResult(snapshot=snapshot, outcomes=outcomes, changes=changes, first_fatal=first_fatal, fold=fold,
                        cached=[fold, settled, *counted, first_fatal, *cached, ev])


def _fold(films: DataFrame, ev: DataFrame, first_fatal: DataFrame, fatal_keys: DataFrame,
          num_partitions: int | None, relational_singles: bool,
          hot_events: int) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Classify voided and id-less entries, fold the rest.

    Returns the fold and the settled outcomes, both cached, and whatever else is cached for them.
    """
    entries = ev.filter(F.col("kind") != KIND_EDIT)
    flagged = entries.join(first_fatal, "app_id", "left").join(
        fatal_keys.withColumn("dyn", F.lit(True)), ["app_id", "batch_index", "id"], "left"
    )
    voided = F.col("fatal_batch").isNotNull() & (F.col("batch_index") >= F.col("fatal_batch"))
    makes_fatal = (
        F.col("type_error")
        | (F.col("id").isNull() & F.col("vn"))
        | (F.coalesce(F.col("dyn"), F.lit(False)) & F.col("vn"))
    )
    action = (
        F.when(voided & (F.col("batch_index") == F.col("fatal_batch")) & makes_fatal, "fatal")
        .when(voided, "skipped")
        .when(F.col("type_error"), "fatal")
        .when(F.col("id").isNull() & F.col("vn"), "fatal")
        .when(F.col("id").isNull(), "reject")
    )
    reason = (
        F.when(F.col("type_error"), "type_error")
        .when(F.col("id").isNull() & F.col("vn"), "missing_id")
        .when(F.col("vn"), "repeated_new_id")
    )
    classified = flagged.withColumn("action", action).withColumn(
        "reason", F.when(F.col("action") == "fatal", reason)
    )
    settled = classified.filter(F.col("action").isNotNull()).select(
        "app_id", "import_id", "kind", "app_seq", "app_t", "batch_index", "entry_index", "id", "action", "reason",
        F.lit(False).alias("pre_exists"),
        F.col("title").isNotNull().alias("has_title"),
        F.col("description").isNotNull().alias("has_description"),
        F.col("rating").alias("entry_rating"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    to_fold = classified.filter(F.col("action").isNull()).select(*ev.columns).unionByName(
        ev.filter((F.col("kind") == KIND_EDIT) & F.col("id").isNotNull())
    )
    fold_in = to_fold.select(
        F.lit(1).alias("rec"), "*",
        F.lit(None).cast("string").alias("publishing_status"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    single, cached = None, []
    hot = hot_films(ev, hot_events)
    if relational_singles:
        # Films named by one event are judged relationally; only the others need the ordered fold.
        counted = fold_in.withColumn("_events", F.count(F.lit(1)).over(Window.partitionBy("id")))
        counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(counted)
        single = counted.filter(F.col("_events") == 1).drop("_events")
        fold_in = counted.filter(F.col("_events") > 1).drop("_events")
    hot_in = None
    if hot is not None:
        hot_in = fold_in.join(hot, "id", "left_semi")
        fold_in = fold_in.join(hot, "id", "left_anti")
    named = films.join(fold_in.select("id").distinct(), "id", "left_semi")
    folded = run_fold(fold_in, stored_rows(named), num_partitions)
    if single is not None:
        folded = folded.unionByName(apply_single_events(single, films))
    if hot_in is not None:
        split, states = fold_hot_films(hot_in, films.join(hot, "id", "left_semi"), hot_events)
        cached += [states, hot]
        folded = folded.unionByName(split)
    fold = folded.persist(StorageLevel.MEMORY_AND_DISK)
    return fold, settled, cached
