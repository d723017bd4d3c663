"""The line feed imported run by run: each run takes up what has landed since the one before it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.operators.batches import assign_batches
from bulkmerge.plans.engine import KIND_LINE, ImportResult, apply_events, line_events, run_events
from bulkmerge.plans.imports import load, typed_line_entries
from bulkmerge.session import new_dir
from bulkmerge.spec import BATCH_SIZE, FILM_COLUMNS


def take_up(lines: DataFrame, import_runs: DataFrame) -> DataFrame:
    """`lines` (import_id, landed_at, ...) with the `run` that takes each up, null where none does.

    That is the first finished run of its import, by (started_at, run_id), that starts once the line has landed.
    `run` holds started_at, run_id and batch_size. The finished runs of one import travel as one list.
    """
    runs = (
        import_runs.filter(F.col("outcome") == "finished")
        .groupBy("import_id")
        .agg(F.array_sort(F.collect_list(F.struct("started_at", "run_id", "batch_size"))).alias("_runs"))
    )
    in_time = F.filter("_runs", lambda run: run["started_at"] >= F.col("landed_at"))
    return lines.join(runs, "import_id", "left").withColumn("run", F.get(in_time, F.lit(0))).drop("_runs")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _publish(result: ImportResult, out: str) -> None:
    """Add what the runs set aside, rejected and changed to the reports under `out`."""
    run_id = F.when(F.col("app_id") != F.col("import_id"), F.col("app_seq")).alias("run_id")
    fatal = result.outcomes.filter(F.col("action") == "fatal").select(run_id, "import_id", "entry_index", "reason")
    errors = result.errors().select("import_id", "batch_index", "entry_index", "rule_order", "message")
    changes = result.changes.select(run_id, "import_id", "id").distinct()
    for name, rows in (("quarantine", fatal), ("errors", errors), ("changes", changes)):
        rows.write.mode("append").parquet(f"{out}/{name}")


def import_landed_lines(spark: SparkSession, base_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """The catalogue after the finished runs of all line imports, each with the lines that had landed by its start.

    Runs apply in (started_at, run_id) order with their own batch size and start time. Lines that no run takes up
    follow import by import in batches of `size`, at the time the last line of the feed landed. So every line is
    applied once, and a late one is judged against the catalogue as it then stands. Fatal entries are set aside alone.
    Writes which run took up each line, the quarantine, the errors, the change feed by run and the snapshot.
    """
    films, lines, runs = load(spark, base_dir, "films", "entry_lines", "import_runs")
    out = new_dir(spark, "landed-lines")
    entries = take_up(typed_line_entries(lines), runs).persist(StorageLevel.MEMORY_AND_DISK)
    _write(entries.select("import_id", "entry_index", "run.run_id"), f"{out}/taken_up")

    taken = entries.filter(F.col("run").isNotNull()).select("*", "run.*").drop("run")
    by_run = apply_events(films, run_events(assign_batches(taken, F.col("batch_size")), KIND_LINE))
    snapshot = _write(by_run.snapshot.select(*FILM_COLUMNS), f"{out}/after_runs")
    _publish(by_run, out)
    by_run.release()

    last = F.lit(lines.agg(F.max("landed_at")).first()[0]).cast("timestamp_ntz")
    left = entries.filter(F.col("run").isNull()).drop("run").withColumn("import_time", last)
    late = apply_events(snapshot, line_events(assign_batches(left, size)))
    snapshot = _write(late.snapshot.select(*FILM_COLUMNS), f"{out}/snapshot")
    _publish(late, out)
    late.release()
    entries.unpersist()
    return snapshot
