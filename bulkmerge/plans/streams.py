"""Streaming jobs over the catalogue tables, each consuming its table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkmerge.session import configure, new_dir
from bulkmerge.sources.tables import table_path
from bulkmerge.streaming.edits import run_edit_stream
from bulkmerge.streaming.feeds import run_run_tracking_stream, run_typed_lines_stream
from bulkmerge.streaming.imports import (
    ImportStream, latest_snapshot, run_change_release, run_import_stream, run_notification_stream,
)
from bulkmerge.spec import PAYLOAD_SCHEMA


def _source(base_dir: str, name: str) -> str:
    """A file-stream path for one table: a glob matching exactly its parquet file or folder."""
    path = table_path(base_dir, name)
    head, _, tail = path.rpartition(".")
    return f"{head}[.]{tail}"


def stream_imports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bodies imported continuously; returns the final snapshot of the stream."""
    out = new_dir(spark, "import-stream")
    return run_import_stream(spark, _source(base_dir, "payloads"), table_path(base_dir, "films"), out)


def stream_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change sets released by the continuous import, each (import, film) exactly once."""
    out = new_dir(spark, "import-stream")
    run_import_stream(spark, _source(base_dir, "payloads"), table_path(base_dir, "films"), out)
    return run_change_release(spark, out)


def stream_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages built continuously from released change sets; outbox, log and rejects written once."""
    out = new_dir(spark, "import-stream")
    run_import_stream(spark, _source(base_dir, "payloads"), table_path(base_dir, "films"), out)
    return run_notification_stream(spark, out)


def restart_import_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the import stream, restart it from its checkpoint, and replay its last micro-batch.

    The restart finds no new input; the replay finds every output of that
    micro-batch complete and writes nothing, so the final snapshot is that of
    a single uninterrupted run.
    """
    configure(spark)
    out = new_dir(spark, "import-stream")
    films = table_path(base_dir, "films")
    source = _source(base_dir, "payloads")
    run_import_stream(spark, source, films, out)
    run_import_stream(spark, source, films, out)
    handler = ImportStream(spark, films, out)
    from bulkmerge.streaming.storage import complete_batches

    done = complete_batches(spark, f"{out}/snapshots")
    if done:
        handler(spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(base_dir, "payloads")), done[-1])
    return latest_snapshot(spark, films, out)


def stream_typed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON lines typed continuously, each (import, entry) emitted once however often it lands."""
    return run_typed_lines_stream(spark, _source(base_dir, "entry_lines"), new_dir(spark, "line-stream"))


def stream_run_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import start and finish times maintained continuously from the run log stream."""
    return run_run_tracking_stream(spark, _source(base_dir, "import_runs"), new_dir(spark, "run-stream"))


def stream_direct_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct edits applied continuously, late edits re-derived in edit-time order."""
    out = new_dir(spark, "edit-stream")
    return run_edit_stream(spark, _source(base_dir, "film_edits"), table_path(base_dir, "films"), out)
