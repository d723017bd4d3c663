"""Catalogue jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs with declared schemas and returns a
DataFrame.  Jobs that publish tables (snapshots, ledgers, reports, outboxes)
write them under a fresh folder of the session's work folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.functions.rules import record_rule_violations
from bulkmerge.functions.status import initial_status as status_of
from bulkmerge.operators import insights, judge, ledger, notify, quality
from bulkmerge.operators import batches as batch_ops
from bulkmerge.plans.engine import KIND_EDIT, ImportResult
from bulkmerge.plans.imports import (
    edit_import, line_import, load, payload_import, replay_import, timeline_import,
    typed_line_entries, typed_payload_entries,
)
from bulkmerge.plans.staging import stage_into
from bulkmerge.session import new_dir, standing_dir
from bulkmerge.sources import payloads as src
from bulkmerge.sources.lines import distinct_lines
from bulkmerge.sources.tables import read_table, table_path
from bulkmerge.spec import BATCH_SIZE, FILM_COLUMNS
from bulkmerge.streaming import imports
from bulkmerge.streaming.storage import append_new, complete, exists

TYPED_COLUMNS = [
    "import_id", "entry_index", "id", "title", "description", "rating", "published", "subscriber_emails", "type_error",
]
STATE = ["title", "description", "rating", "publishing_status", "subscriber_emails", "created_at", "updated_at"]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- staging

def check_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per distinct body: accepted array, valid JSON that is not an array, or invalid JSON."""
    (payloads,) = load(spark, base_dir, "payloads")
    return src.check_payloads(payloads)


def stage_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the import ledger (accepted bodies) and the refusal report; return the ledger.

    Staging goes through `stage_into`, so running it again on the same ledger
    folder adds no rows.
    """
    (payloads,) = load(spark, base_dir, "payloads")
    return stage_into(spark, payloads, new_dir(spark, "staging"))


def count_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level element count of every accepted body, the entry count stored on the ledger."""
    (payloads,) = load(spark, base_dir, "payloads")
    return src.count_entries(payloads)


def explode_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every accepted body, numbered from 1, with its JSON type and text."""
    (payloads,) = load(spark, base_dir, "payloads")
    return src.explode_entries(payloads)


def _all_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads, lines = load(spark, base_dir, "payloads", "entry_lines")
    p = typed_payload_entries(payloads).select(*TYPED_COLUMNS)
    q = typed_line_entries(lines).select(*TYPED_COLUMNS)
    return p.unionByName(q)


def _all_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """import_id and typed film id of every entry (bodies and lines); only the id is typed."""
    payloads, lines = load(spark, base_dir, "payloads", "entry_lines")
    p = typed_payload_entries(payloads, fields=("id",)).select("import_id", "id")
    q = typed_line_entries(lines, fields=("id",)).select("import_id", "id")
    return p.unionByName(q)


def coerce_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of every entry of accepted bodies and distinct JSON lines."""
    return _all_typed(spark, base_dir)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch of every typed entry (bodies and lines) for the default batch size of 10,000."""
    typed = _all_typed(spark, base_dir).select("import_id", "entry_index")
    return batch_ops.assign_batches(typed, BATCH_SIZE)


def plan_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index ranges of each accepted body's batches, as a serial batch loop would visit them."""
    (payloads,) = load(spark, base_dir, "payloads")
    return batch_ops.plan_batches(src.count_entries(payloads), BATCH_SIZE)


def track_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per import: first start of any attempt, finish of the latest finished attempt, attempts, failures."""
    (runs,) = load(spark, base_dir, "import_runs")
    return ledger.track_import(runs)


def import_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted import with runs: seconds queued before the first run and seconds until its finish."""
    payloads, runs = load(spark, base_dir, "payloads", "import_runs")
    return insights.import_latency(src.accepted_payloads(payloads), ledger.track_import(runs))


# ---------------------------------------------------------------- entries judged alone

def _judged(spark: SparkSession, base_dir: str, with_type_errors: bool = False) -> DataFrame:
    films, payloads = load(spark, base_dir, "films", "payloads")
    typed = typed_payload_entries(payloads)
    if not with_type_errors:
        typed = typed.filter(~F.col("type_error"))
    return judge.judged(typed, films)


def match_existing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed entry matched to the stored film with the same canonical id, with the stored values."""
    j = _judged(spark, base_dir)
    return j.select("import_id", "entry_index", "id", "already_exists", *judge.OLD.values())


def validate_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each typed entry passes the import rules when judged alone against the catalogue."""
    return _judged(spark, base_dir).select("import_id", "entry_index", "already_exists", "is_valid")


def explain_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered validation messages, one per broken rule, for entries judged alone."""
    return judge.explain_errors(_judged(spark, base_dir))


def initial_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting status of every entry that would create a film, from its published flag."""
    j = _judged(spark, base_dir).filter(F.col("id").isNotNull() & ~F.col("already_exists"))
    return j.select("import_id", "entry_index", "id", status_of(F.col("published")).alias("publishing_status"))


def patch_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries for stored films merged into the stored row: given values replace, nulls keep."""
    j = _judged(spark, base_dir).filter(F.col("already_exists"))
    return j.select(
        "import_id", "entry_index", "id",
        *[F.col(f"new_{c}").alias(c) for c in ("title", "description", "rating", "subscriber_emails")],
    )


def next_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transition of every entry for a stored film under the import's flag rule."""
    j = _judged(spark, base_dir).filter(F.col("already_exists"))
    return j.select("import_id", "entry_index", "id", "old_status", "new_status")


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each valid entry for a stored film would change any stored value."""
    j = _judged(spark, base_dir).filter(F.col("already_exists") & F.col("is_valid"))
    return j.select("import_id", "entry_index", "id", "is_changed")


def route_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """fatal, reject, insert, update or unchanged for each entry judged alone."""
    films, payloads = load(spark, base_dir, "films", "payloads")
    return judge.route_entries(typed_payload_entries(payloads), films)


def _judged_batched(spark: SparkSession, base_dir: str) -> DataFrame:
    films, payloads = load(spark, base_dir, "films", "payloads")
    typed = batch_ops.assign_batches(typed_payload_entries(payloads), BATCH_SIZE)
    return judge.judged(typed, films)


def pick_one_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner among the changing valid entries of one film within one batch (highest index)."""
    return judge.pick_one_per_key(_judged_batched(spark, base_dir))


def upsert_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each batch would write when applied alone to the stored catalogue."""
    return judge.upsert_batch(_judged_batched(spark, base_dir))


def error_counts_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation failures per import rule over all staged entries."""
    return insights.error_counts_by_rule(judge.explain_errors(_judged(spark, base_dir)))


# ---------------------------------------------------------------- sequential payload import

def _payload_run(spark: SparkSession, base_dir: str, **kw) -> tuple[ImportResult, DataFrame, DataFrame]:
    """Run the import over bodies checked once; the checked bodies feed the ledger too."""
    films, payloads = load(spark, base_dir, "films", "payloads")
    checked = src.checked_payloads(payloads, for_typing=True).persist(StorageLevel.MEMORY_AND_DISK)
    return payload_import(films, checked, **kw), films, checked


def import_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all accepted bodies and publish snapshot, error report, ledger and change feed.

    The change feed is written last, after the snapshot it describes.
    """
    r, films, payloads = _payload_run(spark, base_dir)
    out = new_dir(spark, "payload-import")
    snapshot = _write(r.snapshot.select(*FILM_COLUMNS), f"{out}/snapshot")
    errors = r.errors()
    _write(errors.select("import_id", "batch_index", "entry_index", "rule_order", "message"), f"{out}/errors")
    led, _ = src.stage_ledger(payloads)
    accepted = src.accepted_payloads(payloads).select("import_id", F.col("received_at").alias("run_time"))
    msgs = ledger.collect_errors(errors, accepted)
    _write(ledger.update_ledger(led, msgs, accepted, r.first_fatal), f"{out}/ledger")
    _write(_changed_keys(r), f"{out}/changes")
    r.release()
    payloads.unpersist()
    return snapshot


def import_into(spark: SparkSession, base_dir: str, out_dir: str, import_ids: list[str] | None = None) -> DataFrame:
    """Apply landed bodies, or only those of `import_ids`, to the standing catalogue under `out_dir`.

    Runs build on each other, see `streaming.imports.import_into`.
    """
    (payloads,) = load(spark, base_dir, "payloads")
    if import_ids is not None:
        payloads = payloads.filter(F.col("import_id").isin(import_ids))
    return imports.import_into(spark, payloads, table_path(base_dir, "films"), out_dir)


def entry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every entry in the sequential batched import (insert ... skipped)."""
    r, _, _ = _payload_run(spark, base_dir)
    return r.outcomes.select("import_id", "entry_index", "batch_index", "id", "action")


def insert_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films the sequential import created, as inserted."""
    r, _, _ = _payload_run(spark, base_dir)
    return r.changes.filter(F.col("action") == "insert").select(
        "import_id", "id", "title", "description", "rating", "publishing_status", "subscriber_emails",
        "created_at", "updated_at",
    )


def apply_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every update the sequential import applied, with the row right after its batch."""
    r, _, _ = _payload_run(spark, base_dir)
    return r.changes.filter(F.col("action") == "update").select("import_id", "batch_index", "id", *STATE)


def _changed_keys(r: ImportResult) -> DataFrame:
    return r.changes.filter(F.col("action").isin("insert", "update")).select("import_id", "id").distinct()


def changed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (import, film) pairs that an import inserted or updated: the change feed."""
    r, _, _ = _payload_run(spark, base_dir)
    return _changed_keys(r)


def status_counts_after_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films per publishing status after all staged imports, the headline check of an import."""
    r, _, _ = _payload_run(spark, base_dir)
    return r.snapshot.groupBy("publishing_status").agg(F.count(F.lit(1)).alias("films"))


def _differences(before: DataFrame, after_touched: DataFrame, with_updated_at: bool) -> DataFrame:
    """created / edited for touched films whose values differ from the stored row."""
    cols = ["title", "description", "rating", "publishing_status", "subscriber_emails"]
    if with_updated_at:
        cols.append("updated_at")
    old = before.select("id", F.lit(True).alias("_had"), *[F.col(c).alias(f"o_{c}") for c in cols])
    j = after_touched.join(old, "id", "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
    change = F.when(F.col("_had").isNull(), "created").when(differs, "edited")
    return j.select("id", change.alias("change")).filter(F.col("change").isNotNull())


def net_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose values differ between the stored catalogue and the catalogue after all imports."""
    r, films, _ = _payload_run(spark, base_dir)
    finals = r.fold.filter(F.col("out") == "F").select(*FILM_COLUMNS)
    return _differences(films, finals, with_updated_at=False)


def collect_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each import's validation messages in (batch, entry, rule) order, as stored on the ledger."""
    r, _, payloads = _payload_run(spark, base_dir)
    return ledger.collect_errors(r.errors(), src.accepted_payloads(payloads))


def summarize_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per import: entries by outcome, message count and whether every batch ran."""
    r, _, payloads = _payload_run(spark, base_dir)
    accepted = src.accepted_payloads(payloads)
    msgs = ledger.collect_errors(r.errors(), accepted)
    return ledger.summarize_import(r.outcomes, accepted, msgs, r.first_fatal)


def ledger_after_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The import ledger after the imports ran: messages appended, start and finish set; written out."""
    r, _, payloads = _payload_run(spark, base_dir)
    led, _ = src.stage_ledger(payloads)
    accepted = src.accepted_payloads(payloads).select("import_id", F.col("received_at").alias("run_time"))
    msgs = ledger.collect_errors(r.errors(), accepted)
    out = new_dir(spark, "ledger")
    return _write(ledger.update_ledger(led, msgs, accepted, r.first_fatal), f"{out}/ledger")


def _import_messages(r: ImportResult) -> tuple[DataFrame, DataFrame]:
    after = r.state_after_application()
    return notify.messages_for(after, ["import_id", "app_t"])


MESSAGE_COLUMNS = ["movie_id", "recipient_pos", "email", "sender", "subject", "body_text", "body_html"]


def _log_new(identified: DataFrame, base_dir: str, out: str) -> None:
    """Append the messages' rows to the standing log under `out`, which starts as the given notification log."""
    spark, path = identified.sparkSession, f"{out}/log"
    given = table_path(base_dir, "notification_log")
    if not complete(spark, path) and exists(spark, given):
        read_table(spark, base_dir, "notification_log").write.mode("overwrite").parquet(path)
    append_new(identified.select("id", "email", "movie_id", F.col("app_t").alias("created_at")), path)


def _send_new(messages: DataFrame, source: str, base_dir: str, out: str, outbox: str, by_source: bool = False) -> DataFrame:
    """Append to the standing outbox and log under `out` the messages that they lack; returns the outbox.

    A message is known by its `source` (import or edit), film and place on the film's list.
    """
    known = notify.log_rows(messages, [source, "movie_id", "recipient_pos"]).persist(StorageLevel.MEMORY_AND_DISK)
    rows = known.select("id", source, *MESSAGE_COLUMNS)
    if by_source:
        rows = rows.hint("rebalance", F.col(source))  # few files per source, and large sources split
    sent = append_new(rows, f"{out}/{outbox}", partition_by=(source,) if by_source else ())
    _log_new(known, base_dir, out)
    known.unpersist()
    return sent.select(source, *MESSAGE_COLUMNS)


def notify_subscribers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages for every film each import changed, read as the film stood after that import.

    Appends them to the outbox (a folder per import) and the notification log under `out_dir` (by default a folder
    that all runs over these tables share), without those already there, and writes the rejected recipients; returns
    the outbox.
    """
    r, _, payloads = _payload_run(spark, base_dir)
    messages, rejected = _import_messages(r)
    out = out_dir or standing_dir(spark, "notifications", base_dir)
    sent = _send_new(messages, "import_id", base_dir, out, "outbox", by_source=True)
    _write(rejected.select("import_id", "movie_id", "recipient_pos", "email"), f"{out}/rejected")
    r.release()
    payloads.unpersist()
    return sent


def log_notifications(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log rows of all messages, with ids stable across reruns; the standing log gains those it lacks.

    The log lies under `out_dir`, by default where `notify_subscribers` keeps it, and starts as the given log.
    """
    r, _, _ = _payload_run(spark, base_dir)
    messages, _ = _import_messages(r)
    known = notify.log_rows(messages, ["import_id", "movie_id", "recipient_pos"])
    _log_new(known, base_dir, out_dir or standing_dir(spark, "notifications", base_dir))
    return known.select("id", "import_id", "movie_id", "recipient_pos", "email", F.col("app_t").alias("created_at"))


def import_with_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue after all imports with batches of 333 that share their boundary entry."""
    r, _, _ = _payload_run(spark, base_dir, size=333, overlap=True)
    return r.snapshot.select(*FILM_COLUMNS)


def replay_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rebuilt by re-applying every finished run with its own batch size and start time."""
    films, payloads, runs = load(spark, base_dir, "films", "payloads", "import_runs")
    return replay_import(films, payloads, runs).snapshot.select(*FILM_COLUMNS)


def catalogue_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue after payload imports, line imports and direct edits interleaved in time order."""
    films, payloads, lines, edits = load(spark, base_dir, "films", "payloads", "entry_lines", "film_edits")
    return timeline_import(films, payloads, lines, edits).snapshot.select(*FILM_COLUMNS)


# ---------------------------------------------------------------- line imports

def _line_run(spark: SparkSession, base_dir: str) -> ImportResult:
    films, lines = load(spark, base_dir, "films", "entry_lines")
    return line_import(films, lines)


def import_entry_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply line imports with quarantine; publish quarantine, snapshot, errors and change feed."""
    r = _line_run(spark, base_dir)
    out = new_dir(spark, "line-import")
    _write(_quarantine(r), f"{out}/quarantine")
    snapshot = _write(r.snapshot.select(*FILM_COLUMNS), f"{out}/snapshot")
    _write(r.errors().select("import_id", "batch_index", "entry_index", "rule_order", "message"), f"{out}/errors")
    _write(_changed_keys(r), f"{out}/changes")
    r.release()
    return snapshot


def _quarantine(r: ImportResult) -> DataFrame:
    return r.outcomes.filter(F.col("action") == "fatal").select("import_id", "entry_index", "reason").distinct()


def quarantine_fatal_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-import entries set aside as fatal, with the reason."""
    return _quarantine(_line_run(spark, base_dir))


# ---------------------------------------------------------------- direct edits

def _edit_run(spark: SparkSession, base_dir: str) -> tuple[ImportResult, DataFrame, DataFrame]:
    films, edits = load(spark, base_dir, "films", "film_edits")
    return edit_import(films, edits), films, edits


def apply_direct_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply edits; publish refusals, snapshot and changed ids."""
    r, films, edits = _edit_run(spark, base_dir)
    out = new_dir(spark, "edits")
    _write(_rejected_edits(r, edits), f"{out}/refused")
    snapshot = _write(r.snapshot.select(*FILM_COLUMNS), f"{out}/snapshot")
    finals = r.fold.filter(F.col("out") == "F").select(*FILM_COLUMNS)
    _write(_differences(films, finals, with_updated_at=True), f"{out}/changes")
    r.release()
    return snapshot


def _rejected_edits(r: ImportResult, edits: DataFrame) -> DataFrame:
    refused = r.fold.filter((F.col("out") == "E") & (F.col("action") == "refused"))
    v = record_rule_violations(F.col("title"), F.col("description"), F.col("rating"), F.col("publishing_status"))
    rows = refused.select(F.col("app_seq").alias("edit_id"), F.col("id").alias("film_id"), F.explode(v).alias("v"))
    rows = rows.select("edit_id", "film_id", "v.field", "v.rule")
    no_id = (
        edits.filter(F.col("film_id").isNull())
        .select("edit_id")
        .distinct()
        .select("edit_id", F.lit(None).cast("string").alias("film_id"), F.lit("film_id").alias("field"),
                F.lit("presence").alias("rule"))
    )
    return rows.unionByName(no_id)


def rejected_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct edits refused because the edited film would break a record rule, with the rules broken."""
    r, _, edits = _edit_run(spark, base_dir)
    return _rejected_edits(r, edits)


def capture_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films that direct edits created or changed, by comparing the catalogue before and after."""
    r, films, _ = _edit_run(spark, base_dir)
    finals = r.fold.filter(F.col("out") == "F").select(*FILM_COLUMNS)
    return _differences(films, finals, with_updated_at=True)


def notify_edit_subscribers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages for subscribers of every film a direct edit created or changed.

    The outbox for edits and the notification log under `out_dir` gain those they lack; returns the outbox.
    """
    r, _, _ = _edit_run(spark, base_dir)
    changed = r.changes.filter(F.col("kind") == KIND_EDIT).select(
        F.col("app_seq").alias("edit_id"), "id", "title", "subscriber_emails", "app_t"
    )
    messages, _ = notify.messages_for(changed, ["edit_id", "app_t"])
    out = out_dir or standing_dir(spark, "notifications", base_dir)
    sent = _send_new(messages, "edit_id", base_dir, out, "edit_outbox")
    r.release()
    return sent


def set_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct-edit publish rule applied to each edit of a stored film."""
    films, edits = load(spark, base_dir, "films", "film_edits")
    return quality.set_published(edits.dropDuplicates(["edit_id"]), films)


# ---------------------------------------------------------------- catalogue audits

def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue films breaking the record rules (presence, numericality, inclusion)."""
    (films,) = load(spark, base_dir, "films")
    return quality.validate_records(films)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows breaking the table constraints (not-null, rating range, status list)."""
    (films,) = load(spark, base_dir, "films")
    return quality.check_constraints(films)


def audit_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record-rule and constraint violations in one report, written out."""
    (films,) = load(spark, base_dir, "films")
    out = new_dir(spark, "audit")
    return _write(quality.audit_films(films), f"{out}/violations")


def filter_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published films (status exactly 'published'), filtered at the scan."""
    (films,) = load(spark, base_dir, "films")
    return quality.filter_status(films, "published")


def find_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film ids named by two or more entries of the same import."""
    (payloads,) = load(spark, base_dir, "payloads")
    return quality.find_duplicate_keys(typed_payload_entries(payloads, fields=("id",)))


def find_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification log rows naming no film of the catalogue."""
    log, films = load(spark, base_dir, "notification_log", "films")
    return quality.find_orphans(log, films)


def fetch_changed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of the films the notification log names, each once."""
    films, log = load(spark, base_dir, "films", "notification_log")
    return quality.fetch_changed(films, log.select(F.col("movie_id").alias("id")))


def fan_out_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per subscriber list element, in list order, repeats kept."""
    (films,) = load(spark, base_dir, "films")
    return notify.fan_out_recipients(films, ["id"]).select("id", "recipient_pos", "email")


def render_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender, subject, text and escaped HTML of the change message for every film."""
    (films,) = load(spark, base_dir, "films")
    return notify.render_messages(films)


# ---------------------------------------------------------------- reports

def notifications_per_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised address: messages, distinct films, first and last send."""
    (log,) = load(spark, base_dir, "notification_log")
    return insights.notifications_per_recipient(log)


def recipient_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised address: the sorted ids of the films listing it."""
    (films,) = load(spark, base_dir, "films")
    return insights.recipient_films(films)


def hot_keys_per_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per import, the film id its entries name most often, with its share."""
    return insights.hot_keys_per_import(_all_ids(spark, base_dir))


def entry_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line import: lines that landed after later-positioned lines, and the largest delay."""
    (lines,) = load(spark, base_dir, "entry_lines")
    return insights.entry_lateness(distinct_lines(lines))


def redelivered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON lines delivered more than once, with their copy counts."""
    (lines,) = load(spark, base_dir, "entry_lines")
    return insights.redelivered_lines(lines)


def resubmitted_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies submitted under two or more import ids."""
    (payloads,) = load(spark, base_dir, "payloads")
    return insights.resubmitted_payloads(payloads)


def dropped_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses notified about a film that are no longer on its subscriber list."""
    log, films = load(spark, base_dir, "notification_log", "films")
    return insights.dropped_subscribers(log, films)


def subscriber_list_hygiene(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose subscriber lists hold blank, repeated or unnormalised addresses."""
    (films,) = load(spark, base_dir, "films")
    return insights.subscriber_list_hygiene(films)


def approx_distinct_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct reachable or reached addresses (HyperLogLog++)."""
    films, log = load(spark, base_dir, "films", "notification_log")
    return insights.approx_distinct_recipients(films, log)


def approx_run_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job attempt durations."""
    (runs,) = load(spark, base_dir, "import_runs")
    return insights.approx_run_duration_quantiles(runs)


def approx_heavy_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films named by an outsized share of all entries, the hot keys of the merge."""
    return insights.heavy_ids(_all_ids(spark, base_dir))


def catalogue_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film version the interleaved timeline produced, with the event that produced it.

    One row per insert or applied update of a payload or line import batch and
    per created or changed film of a direct edit: source ('payload', 'line' or
    'edit'), the import id or edit id, the batch, the event time and the row
    right after it.  The audit trail behind `catalogue_timeline`.
    """
    films, payloads, lines, edits = load(spark, base_dir, "films", "payloads", "entry_lines", "film_edits")
    r = timeline_import(films, payloads, lines, edits)
    source = F.when(F.col("kind") == 0, "payload").when(F.col("kind") == 1, "line").otherwise("edit")
    return r.changes.select(
        "id",
        source.alias("source"),
        "import_id",
        F.when(F.col("kind") == KIND_EDIT, F.col("app_seq")).alias("edit_id"),
        F.when(F.col("kind") != KIND_EDIT, F.col("batch_index")).alias("batch_index"),
        F.col("app_t").alias("changed_at"),
        "action",
        *STATE,
    )


def timeline_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriber messages for every change of the interleaved timeline.

    Payload and line imports notify once per (import, film) with the film as it
    stood right after that import; a direct edit notifies with the film right
    after the edit.  Blank addresses are not sent.  `event_id` is the import id
    or the edit id as text.
    """
    films, payloads, lines, edits = load(spark, base_dir, "films", "payloads", "entry_lines", "film_edits")
    r = timeline_import(films, payloads, lines, edits)
    after_imports = r.state_after_application().select(
        F.lit("import").alias("source"), F.col("import_id").alias("event_id"), "id", "title", "subscriber_emails",
    )
    after_edits = r.changes.filter(F.col("kind") == KIND_EDIT).select(
        F.lit("edit").alias("source"), F.col("app_seq").cast("string").alias("event_id"),
        "id", "title", "subscriber_emails",
    )
    messages, _ = notify.messages_for(after_imports.unionByName(after_edits), ["source", "event_id"])
    return messages.select(
        "source", "event_id", "movie_id", "recipient_pos", "email", "sender", "subject", "body_text", "body_html"
    )
