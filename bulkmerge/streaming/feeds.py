"""Streams over the JSON-lines feed and the import run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.operators.coerce import coerce_fields
from bulkmerge.operators.ledger import track_import
from bulkmerge.session import configure
from bulkmerge.sources.lines import line_elements
from bulkmerge.streaming.storage import batch_dir, complete_batches, landed_files, write_once
from bulkmerge.spec import ENTRY_LINE_SCHEMA, IMPORT_RUN_SCHEMA

TYPED_COLUMNS = [
    "import_id", "entry_index", "id", "title", "description", "rating", "published", "subscriber_emails", "type_error",
]


def run_typed_lines_stream(spark: SparkSession, source: str, out_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Type each distinct (import_id, entry_index) once, however late or often it is delivered.

    Deduplication keeps every key seen in the checkpointed state store (no
    watermark: a redelivery may come arbitrarily late), then typing is a
    stateless projection.  Output is appended to a parquet table.
    """
    configure(spark)
    out = out_dir.rstrip("/")
    lines = landed_files(spark, ENTRY_LINE_SCHEMA, source, files_per_trigger)
    typed = coerce_fields(line_elements(lines.dropDuplicates(["import_id", "entry_index"])).drop("element"))
    query = (
        typed.select(*TYPED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{out}/typed")
        .option("checkpointLocation", f"{out}/checkpoints/typed")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/typed").select(*TYPED_COLUMNS)


def run_run_tracking_stream(spark: SparkSession, source: str, out_dir: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Keep each import's start, finish, attempts and failures in the state store; returns the current ones.

    The aggregate is the batch `track_import` run incrementally. Every micro-batch adds a folder with the imports that
    changed, so a write that breaks off leaves all earlier ones readable; an import's newest row counts.
    """
    out = out_dir.rstrip("/")
    runs = landed_files(spark, IMPORT_RUN_SCHEMA, source, files_per_trigger)
    tracked = track_import(runs)

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, batch_dir(f"{out}/tracked", batch_id))

    query = (
        tracked.writeStream.outputMode("update")
        .foreachBatch(write_changed)
        .option("checkpointLocation", f"{out}/checkpoints/tracked")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = complete_batches(spark, f"{out}/tracked")
    if not done:
        return spark.createDataFrame([], tracked.schema)
    read = spark.read.option("basePath", f"{out}/tracked").parquet(*(batch_dir(f"{out}/tracked", n) for n in done))
    newest = read.groupBy("import_id").agg(F.max_by(F.struct(*tracked.columns), "batch").alias("row"))
    return newest.select("row.*")
