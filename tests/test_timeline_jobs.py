"""Timeline jobs end to end over small tables written by the test."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from bulkmerge.plans import jobs
from bulkmerge.spec import ENTRY_LINE_SCHEMA, FILM_EDIT_SCHEMA
from tests.helpers import T0, entry, film, films_df, payloads_df, uid

# All ids, titles and addresses below are made up for these tests.


def _tables(spark):
    base = tempfile.mkdtemp(prefix="timeline-test-")
    films_df(spark, [film(1, emails=["a@example.com"]), film(2, emails=["b@example.com", " "])]).write.parquet(
        os.path.join(base, "films.parquet"))
    payloads_df(spark, [("p1", 10, [entry(1, title="From import")])]).write.parquet(
        os.path.join(base, "payloads.parquet"))
    spark.createDataFrame([("L1", 1, '{"id": "%s", "rating": 4}' % uid(2), T0 + timedelta(minutes=5))],
                          ENTRY_LINE_SCHEMA).write.parquet(os.path.join(base, "entry_lines.parquet"))
    spark.createDataFrame(
        [(7, uid(1), T0 + timedelta(minutes=20), "console", "From edit", None, None, None, None)], FILM_EDIT_SCHEMA
    ).write.parquet(os.path.join(base, "film_edits.parquet"))
    return base


def test_timeline_versions_and_notifications(spark):
    base = _tables(spark)
    versions = jobs.catalogue_versions(spark, base).orderBy("changed_at").collect()
    assert [(v.source, v.id, v.title) for v in versions] == [
        ("line", uid(2), "A film title"), ("payload", uid(1), "From import"), ("edit", uid(1), "From edit"),
    ]
    msgs = jobs.timeline_notifications(spark, base)
    got = sorted((m.source, m.event_id, m.movie_id, m.email, m.subject) for m in msgs.collect())
    assert got == [
        ("edit", "7", uid(1), "a@example.com", "From edit updated"),
        ("import", "L1", uid(2), "b@example.com", "A film title updated"),
        ("import", "p1", uid(1), "a@example.com", "From import updated"),
    ]
    final = {r.id: r.title for r in jobs.catalogue_timeline(spark, base).collect()}
    assert final == {uid(1): "From edit", uid(2): "A film title"}
    assert jobs.catalogue_timeline(spark, base).filter(F.col("id") == uid(2)).first().rating == 4
