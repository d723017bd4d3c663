"""Continuous direct edits that may arrive late, out of order or twice.

Each micro-batch stores its edits not seen before, then re-derives every film
they touch from the stored catalogue and all of that film's edits, applied in
(edited_at, edit_id) order.  A late edit therefore lands where it belongs in
the film's history instead of on top of it.  Only touched films are
recomputed, and only the parts of the catalogue that hold them are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.plans.imports import edit_import
from bulkmerge.spec import FILM_EDIT_SCHEMA, FILM_SCHEMA
from bulkmerge.streaming.catalogue import StoredCatalogue
from bulkmerge.streaming.storage import batch_dir, complete, complete_batches, landed_files, write_once


class EditStream:
    def __init__(self, spark: SparkSession, films_path: str, out_dir: str):
        self.spark = spark
        self.films_path = films_path
        self.out = out_dir.rstrip("/")
        self.catalogue = StoredCatalogue(spark, films_path, f"{self.out}/snapshots")

    def _stored(self, root: str, below: int, schema) -> DataFrame | None:
        done = complete_batches(self.spark, root, below)
        if not done:
            return None
        return self.spark.read.schema(schema).parquet(*[batch_dir(root, n) for n in done])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if complete(self.spark, batch_dir(f"{self.out}/snapshots", batch_id)):
            return
        base = self.spark.read.schema(FILM_SCHEMA).parquet(self.films_path)
        earlier = self._stored(f"{self.out}/edits", batch_id, FILM_EDIT_SCHEMA)
        fresh = batch.dropDuplicates(["edit_id"])
        if earlier is not None:
            fresh = fresh.join(earlier.select("edit_id"), "edit_id", "left_anti")
        write_once(fresh, batch_dir(f"{self.out}/edits", batch_id))
        fresh = self.spark.read.schema(FILM_EDIT_SCHEMA).parquet(batch_dir(f"{self.out}/edits", batch_id))
        history = fresh if earlier is None else earlier.unionByName(fresh)
        touched = fresh.filter(F.col("film_id").isNotNull()).select(F.col("film_id").alias("id")).distinct()
        redo = edit_import(
            base.join(touched, "id", "left_semi"),
            history.join(touched.select(F.col("id").alias("film_id")), "film_id", "left_semi"),
        )
        self.catalogue.put(redo.snapshot, complete_batches(self.spark, f"{self.out}/snapshots", batch_id), batch_id)
        redo.release()


def run_edit_stream(spark: SparkSession, source: str, films_path: str, out_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir.rstrip("/")
    edits = landed_files(spark, FILM_EDIT_SCHEMA, source, files_per_trigger)
    query = (
        edits.writeStream.foreachBatch(EditStream(spark, films_path, out))
        .option("checkpointLocation", f"{out}/checkpoints/edits")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return StoredCatalogue(spark, films_path, f"{out}/snapshots").films(complete_batches(spark, f"{out}/snapshots"))
