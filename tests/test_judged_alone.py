"""Entries judged alone against the stored catalogue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkmerge.operators import judge
from bulkmerge.operators.batches import assign_batches, plan_batches
from bulkmerge.plans.imports import typed_payload_entries
from bulkmerge.session import configure
from tests.helpers import entry, film, films_df, full_entry, payloads_df, uid


@pytest.fixture(autouse=True)
def _conf(spark):
    configure(spark)


def judged(spark, films, body, size=10000):
    typed = assign_batches(typed_payload_entries(payloads_df(spark, [("i1", 0, body)])), size)
    return judge.judged(typed, films_df(spark, films))


def test_match_existing_canonical_ids(spark):
    j = judged(spark, [film(1)], [entry(uid(1).upper(), title="x"), entry(None, title="y"), full_entry(2)])
    got = {r.entry_index: (r.already_exists, r.old_title) for r in j.collect()}
    assert got == {1: (True, "A film title"), 2: (False, None), 3: (False, None)}


def test_explain_errors_rule_order(spark):
    j = judged(spark, [film(1)], [entry(None, rating=0.5), entry(1, rating=7), full_entry(2)])
    rows = sorted((r.entry_index, r.rule_order, r.message) for r in judge.explain_errors(j).collect())
    assert rows == [
        (1, 1, "Error with entry #1: Title cannot be blank"),
        (1, 2, "Error with entry #1: Description cannot be blank"),
        (1, 4, "Error with entry #1: Rating must be between 1 and 5"),
        (2, 4, "Error with entry #2: Rating must be between 1 and 5"),
    ]


def test_route_entries(spark):
    typed = typed_payload_entries(payloads_df(spark, [("i1", 0, [
        full_entry(None), 7, entry(2, title="t"), full_entry(3), entry(1, title="New"), entry(1)])]))
    got = {r.entry_index: r.action for r in judge.route_entries(typed, films_df(spark, [film(1)])).collect()}
    assert got == {1: "fatal", 2: "fatal", 3: "reject", 4: "insert", 5: "update", 6: "unchanged"}


def test_pick_one_per_key(spark):
    body = [entry(1, title="A"), entry(1, title="B"), entry(1, rating="abc", title="C"), entry(1)]
    rows = judge.pick_one_per_key(judged(spark, [film(1)], body)).collect()
    assert sorted((r.entry_index, r.winner) for r in rows) == [(1, False), (2, True)]


def test_upsert_batch_each_batch_alone(spark):
    body = [full_entry(2), entry(1, title="B"), full_entry(3), full_entry(3)]
    rows = judge.upsert_batch(judged(spark, [film(1)], body, size=2)).collect()
    got = sorted((r.batch_index, r.id, r.action, r.title) for r in rows)
    assert got == [(0, uid(1), "update", "B"), (0, uid(2), "insert", "A film title")]


def test_plan_batches(spark):
    counts = spark.createDataFrame([("a", 0), ("b", 5), ("c", 4)], "import_id string, entry_count int")
    got = sorted(tuple(r) for r in plan_batches(counts, 2).collect())
    assert got == [("b", 0, 1, 2), ("b", 1, 3, 4), ("b", 2, 5, 5), ("c", 0, 1, 2), ("c", 1, 3, 4)]
