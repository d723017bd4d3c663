"""Reports over small tables with known answers."""

# All ids, titles, addresses and times below are made up for these tests.

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from bulkmerge.operators import insights
from bulkmerge.plans import jobs
from bulkmerge.plans.imports import typed_line_entries
from bulkmerge.spec import ENTRY_LINE_SCHEMA, FILM_EDIT_SCHEMA, IMPORT_RUN_SCHEMA, NOTIFICATION_LOG_SCHEMA
from tests.helpers import T0, entry, film, films_df, full_entry, payloads_df, uid


def _after(seconds):
    return T0 + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    tables = {
        "films": films_df(spark, [film(1), film(2, emails=["a@example.com", " A@example.com", ""]),
                                  film(3, emails=None)]),
        "payloads": payloads_df(spark, [
            ("i1", 0, [entry(1, title="New"), entry("{" + uid(1) + "}", rating=9), full_entry(10),
                       full_entry(11, title=None), {"title": "No id"}]),
            ("i2", 10, [entry(1, title="A film title"), entry(2, published=False), entry(2, title="Later")])]),
        "entry_lines": spark.createDataFrame(
            [("L1", 1, '{"id": "%s", "rating": 4}' % uid(3), T0)] * 2, ENTRY_LINE_SCHEMA),
        "import_runs": spark.createDataFrame(
            [(1, "i1", _after(30), _after(40), "failed", 10), (2, "i1", _after(60), _after(100), "finished", 10),
             (3, "L1", _after(60), None, "running", 10)], IMPORT_RUN_SCHEMA),
        "notification_log": spark.createDataFrame(
            [("n1", "TEST@example.com", uid(1), T0), ("n2", "z@example.com", uid(1), T0)], NOTIFICATION_LOG_SCHEMA),
        "film_edits": spark.createDataFrame(
            [(1, uid(1), _after(1), "api", "Edited", None, None, None, None),
             (2, uid(2), _after(2), None, " ", None, None, None, None),
             (3, None, _after(3), None, "Lost", None, None, None, None),
             (4, uid(20), _after(4), "api", "Fresh", "D", Decimal("3.0"), True, ["n@example.com"]),
             (5, uid(1), _after(5), "api", "Edited", None, None, None, None)], FILM_EDIT_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    "import_latency": {("i1", 30.0, 70.0, True)},
    "error_counts_by_rule": {
        (1, "Title cannot be blank", 1, 1), (2, "Description cannot be blank", 1, 1),
        (3, "Rating cannot be blank", 1, 1), (4, "Rating must be between 1 and 5", 1, 1)},
    "net_changes": {(uid(2), "edited"), (uid(10), "created")},
    "status_counts_after_import": {("published", 3), ("unpublished", 1)},
    "find_duplicate_keys": {("i1", uid(1), 2), ("i2", uid(2), 2)},
    "hot_keys_per_import": {("i1", uid(1), 2, 0.5), ("i2", uid(2), 2, 2 / 3), ("L1", uid(3), 1, 1.0)},
    "approx_heavy_films": {(uid(1), 3.0), (uid(2), 2.0), (uid(3), 1.0), (uid(10), 1.0), (uid(11), 1.0)},
    "approx_distinct_recipients": {(3.0,)},
    "approx_run_duration_quantiles": {(10.0, 40.0, 40.0)},
    "capture_changes": {(uid(1), "edited"), (uid(20), "created")},
    "rejected_edits": {(2, uid(2), "title", "presence"), (3, None, "film_id", "presence")},
}


@pytest.mark.parametrize("report", EXPECTED)
def test_reports(spark, base, report):
    rows = getattr(jobs, report)(spark, base).collect()
    assert {tuple(r) for r in rows} == EXPECTED[report] and len(rows) == len(EXPECTED[report])


def test_edits_notify_subscribers_of_films_they_changed(spark, base):
    sent = jobs.notify_edit_subscribers(spark, base).select("edit_id", "movie_id", "email", "subject").collect()
    assert sorted(map(tuple, sent)) == [
        (1, uid(1), "test@example.com", "Edited updated"), (4, uid(20), "n@example.com", "Fresh updated")]


def _parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_hot_keys_parse_each_line_once(spark):
    # Made-up lines; the last one has no id.
    lines = [("L", i, json.dumps(e), T0) for i, e in enumerate([entry(1), entry(1), entry(2), {"title": "No id"}])]
    typed = typed_line_entries(spark.createDataFrame(lines, ENTRY_LINE_SCHEMA), fields=("id",))
    hot = insights.hot_keys_per_import(typed)
    assert [tuple(r) for r in hot.collect()] == [("L", uid(1), 2, 2 / 3)]
    assert _parses(hot) == _parses(typed)


def test_heavy_films_parse_lines_once_for_counts_and_once_for_their_total(spark):
    # Made-up lines; the last one has no id.
    lines = [("L", i, json.dumps(e), T0) for i, e in enumerate([entry(1), entry(1), entry(2), {"title": "No id"}])]
    typed = typed_line_entries(spark.createDataFrame(lines, ENTRY_LINE_SCHEMA), fields=("id",))
    heavy = insights.heavy_ids(typed, share=0.5)
    assert [tuple(r) for r in heavy.collect()] == [(uid(1), 2.0)]
    assert insights.heavy_ids(typed.filter("import_id = 'none'")).count() == 0
    assert _parses(heavy) == 2 * _parses(typed)
