"""Tables that successive runs add to: the catalogue, the outbox and the notification log."""

# All ids, titles and bodies below are made up for these tests.

from __future__ import annotations

import os

import pytest

from bulkmerge.operators.insights import resubmitted_payloads
from bulkmerge.plans import jobs
from bulkmerge.session import configure, standing_dir
from bulkmerge.sources.payloads import check_payloads, count_entries, explode_elements
from bulkmerge.spec import NOTIFICATION_LOG_SCHEMA
from tests.helpers import T0, by_id, entry, film, films_df, full_entry, payloads_df, uid

BODIES = [
    ("i1", 0, [entry(1, title="First"), full_entry(2)]),
    ("i2", 1, [entry(1, title="Second"), entry(2, rating=4.0)]),
    ("i3", 2, [entry(2, title="Third")]),
]


def tables(spark, folder, bodies):
    films_df(spark, [film(1)]).write.mode("overwrite").parquet(f"{folder}/films.parquet")
    payloads_df(spark, bodies).write.mode("overwrite").parquet(f"{folder}/payloads.parquet")
    return str(folder)


def cached_tables(spark):
    return spark.sparkContext._jsc.sc().getPersistentRDDs().size()


def titles(snapshot):
    return {k: v["title"] for k, v in by_id(snapshot).items()}


def test_imports_build_on_the_latest_snapshot_and_run_once(spark, tmp_path):
    base, out = tables(spark, tmp_path / "in", BODIES), str(tmp_path / "out")
    assert titles(jobs.import_into(spark, base, out, ["i1"])) == {uid(1): "First", uid(2): "A film title"}
    held = cached_tables(spark)
    assert titles(jobs.import_into(spark, base, out, ["i2"])) == {uid(1): "Second", uid(2): "A film title"}
    assert titles(jobs.import_into(spark, base, out, ["i1"])) == {uid(1): "Second", uid(2): "A film title"}
    assert cached_tables(spark) == held == 0
    # A run that broke off before its change set was complete leaves nothing behind.
    jobs.import_into(spark, base, out, ["i3"])
    os.remove(f"{out}/changes/batch={3:012d}/_SUCCESS")
    again = by_id(jobs.import_into(spark, base, out))
    assert again[uid(2)]["title"] == "Third" and str(again[uid(2)]["rating"]) == "4.0"
    assert again == by_id(jobs.import_payloads(spark, base))


def test_batch_imports_refuse_the_folder_of_a_stream(spark, tmp_path):
    base = tables(spark, tmp_path / "in", BODIES)
    os.makedirs(tmp_path / "out/checkpoints/imports")
    with pytest.raises(ValueError, match="import stream"):
        jobs.import_into(spark, base, str(tmp_path / "out"))


def test_messages_and_log_rows_are_appended_once(spark, tmp_path):
    out = str(tmp_path / "out")
    base = tables(spark, tmp_path / "in", BODIES[:1])
    assert jobs.notify_subscribers(spark, base, out).count() == 1
    base = tables(spark, tmp_path / "in2", BODIES)
    for _ in range(2):
        sent = {(r.import_id, r.movie_id, r.subject) for r in jobs.notify_subscribers(spark, base, out).collect()}
        assert sent == {("i1", uid(1), "First updated"), ("i2", uid(1), "Second updated")}
        log = spark.read.parquet(f"{out}/log").collect()
        assert {r.id for r in log} == {r.id for r in jobs.log_notifications(spark, base, out).collect()}
        assert len(log) == spark.read.parquet(f"{out}/log").count() == 2


@pytest.mark.parametrize("report", [check_payloads, count_entries, resubmitted_payloads])
def test_bodies_are_not_shuffled(spark, report):
    configure(spark)
    plan = report(payloads_df(spark, BODIES))._jdf.queryExecution().optimizedPlan().toString()
    assert "first(import_id" not in plan and "first(body" not in plan and "Aggregate" in plan


def test_entries_are_expanded_with_one_parse(spark):
    configure(spark)
    plan = explode_elements(payloads_df(spark, BODIES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_the_given_log_is_continued_by_every_run(spark, tmp_path):
    """Without an output folder, all runs over the same tables share one outbox and one log."""
    base = tables(spark, tmp_path / "in", BODIES)
    old = [("0" * 8 + "-0000-4000-8000-" + "0" * 12, "a@example.com", uid(1), T0)]
    spark.createDataFrame(old, NOTIFICATION_LOG_SCHEMA).write.parquet(f"{base}/notification_log.parquet")
    for _ in range(2):
        assert jobs.notify_subscribers(spark, base).count() == 2
        new = {r.id for r in jobs.log_notifications(spark, base).collect()}
        log = spark.read.parquet(f"{standing_dir(spark, 'notifications', base)}/log").collect()
        assert len(log) == 3 and {r.id for r in log} == new | {old[0][0]}
        assert [tuple(r) for r in log if r.id == old[0][0]] == old
