"""Import ledger upkeep: error lists, run tracking and per-import summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIONS = ("insert", "update", "unchanged", "reject", "superseded", "fatal", "skipped")


def collect_errors(errors: DataFrame, imports: DataFrame) -> DataFrame:
    """Each import's messages in (batch_index, entry_index, rule_order) order; none gives []."""
    per_import = errors.groupBy("import_id").agg(
        F.sort_array(F.collect_list(F.struct("batch_index", "entry_index", "rule_order", "message"))).alias("l")
    )
    return imports.select("import_id").join(per_import, "import_id", "left").select(
        "import_id",
        F.coalesce(F.transform("l", lambda x: x["message"]), F.array().cast("array<string>")).alias("messages"),
    )


def track_import(runs: DataFrame) -> DataFrame:
    """First start of any attempt; finish of the latest finished attempt (ties: larger run_id)."""
    finished = F.col("outcome") == "finished"
    latest_finished = F.max(F.when(finished, F.struct("started_at", "run_id", "finished_at")))
    return runs.groupBy("import_id").agg(
        F.min("started_at").alias("started_at"),
        latest_finished["finished_at"].alias("finished_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
    )


def summarize_import(outcomes: DataFrame, imports: DataFrame, messages: DataFrame, first_fatal: DataFrame) -> DataFrame:
    """Entries by action, message count and finished flag per import (zeros for empty imports)."""
    counts = outcomes.groupBy("import_id").agg(
        F.count(F.lit(1)).alias("entries"),
        *[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS],
    )
    fatal = first_fatal.select(F.col("app_id").alias("import_id"), F.lit(True).alias("_fatal"))
    out = (
        imports.select("import_id")
        .join(counts, "import_id", "left")
        .join(messages, "import_id", "left")
        .join(fatal, "import_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "import_id",
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("insert", zero).alias("inserted"),
        F.coalesce("update", zero).alias("updated"),
        F.coalesce("unchanged", zero).alias("unchanged"),
        F.coalesce("reject", zero).alias("rejected"),
        F.coalesce("superseded", zero).alias("superseded"),
        F.coalesce("fatal", zero).alias("fatal"),
        F.coalesce("skipped", zero).alias("skipped"),
        F.coalesce(F.size("messages").cast("bigint"), zero).alias("messages"),
        F.col("_fatal").isNull().alias("finished"),
    )


def update_ledger(ledger: DataFrame, messages: DataFrame, imports: DataFrame, first_fatal: DataFrame) -> DataFrame:
    """Append messages, keep the first start, set finish only for imports without a fatal batch.

    `imports` holds import_id and run_time, the time the import ran.
    """
    fatal = first_fatal.select(F.col("app_id").alias("id"), F.lit(True).alias("_fatal"))
    m = messages.select(F.col("import_id").alias("id"), F.col("messages"))
    t = imports.select(F.col("import_id").alias("id"), "run_time")
    j = ledger.join(m, "id", "left").join(t, "id", "left").join(fatal, "id", "left")
    empty = F.array().cast("array<string>")
    return j.select(
        "id",
        "entries",
        F.concat(F.coalesce("entry_errors", empty), F.coalesce("messages", empty)).alias("entry_errors"),
        "created_at",
        "updated_at",
        F.coalesce("started_at", "run_time").alias("started_at"),
        F.when(F.col("_fatal").isNull() & F.col("run_time").isNotNull(), F.col("run_time"))
        .otherwise(F.col("finished_at"))
        .alias("finished_at"),
        "entry_count",
    )


# Expected-result SQL (DuckDB) over the tables registered as views under their names.
IMPORT_ATTEMPTS_SQL = """
SELECT import_id,
       min(started_at) AS started_at,
       arg_max(finished_at, (started_at, run_id)) FILTER (WHERE outcome = 'finished') AS finished_at,
       count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'failed') AS failures
FROM import_runs GROUP BY import_id
"""
