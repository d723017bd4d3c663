"""Streams over the given tables end where the batch jobs end."""

from __future__ import annotations

from pyspark.sql import functions as F

from bulkmerge.plans import jobs, streams
from bulkmerge.spec import FILM_COLUMNS


def _same(a, b, cols):
    return sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_import_stream_equals_batch_import(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert _same(streams.stream_imports(spark, base), jobs.import_payloads(spark, base), FILM_COLUMNS)
    assert _same(streams.restart_import_stream(spark, base), jobs.import_payloads(spark, base), FILM_COLUMNS)


def test_change_and_notification_streams_equal_batch(spark, data_root):
    base = f"{data_root}/odd"
    assert _same(streams.stream_changes(spark, base), jobs.changed_keys(spark, base), ["import_id", "id"])
    cols = ["import_id", "movie_id", "recipient_pos", "email", "subject", "body_html"]
    assert _same(streams.stream_notifications(spark, base), jobs.notify_subscribers(spark, base), cols)


def test_feed_streams_equal_batch(spark, data_root):
    base = f"{data_root}/odd"
    typed = jobs.coerce_fields(spark, base)
    lines = typed.join(spark.read.parquet(f"{base}/entry_lines.parquet").select("import_id").distinct(), "import_id",
                       "left_semi")
    got = streams.stream_typed_lines(spark, base)
    assert _same(got, lines, got.columns)
    tracked = streams.stream_run_tracking(spark, base)
    assert _same(tracked, jobs.track_import(spark, base), tracked.columns)


def test_edit_stream_equals_batch_edits(spark, data_root):
    base = f"{data_root}/odd"
    got = streams.stream_direct_edits(spark, base)
    assert _same(got, jobs.apply_direct_edits(spark, base), FILM_COLUMNS)
    assert got.filter(F.col("id").isNull()).count() == 0
