"""Films with many events: split over tasks, they end as if every event had been applied in turn."""

# All ids, titles and addresses below are made up for these tests.

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bulkmerge.operators import fold, hot
from bulkmerge.operators.batches import assign_batches
from bulkmerge.plans.engine import apply_events, edit_events, payload_events
from bulkmerge.plans.imports import typed_payload_entries
from bulkmerge.session import configure
from bulkmerge.spec import FILM_EDIT_SCHEMA
from tests.helpers import T0, film, films_df, payloads_df, uid

VALUES = {
    "title": [None, None, "A", "B"],
    "description": [None, None, "d", "e"],
    "rating": [None, None, Decimal(1), Decimal(5), Decimal(9)],
    "published": [None, True, False],
    "subscriber_emails": [None, None, [], ["a@example.com"]],
}


def _entry(values, batch, index, kind):
    e = dict(zip(VALUES, values), id="x", kind=kind, batch_index=batch, entry_index=index, app_t=T0 + timedelta(minutes=batch),
             app_seq=0, app_id="i", import_id="i", tb=False, db=False)
    rating = e["rating"]
    e["rok"] = rating is None or rating <= 5
    e["vn"] = e["rok"] and None not in (e["title"], e["description"], rating)
    return e


def _state_after(state, groups):
    state = dict(state) if state else None
    for _, group in groupby(groups, key=lambda e: e["batch_index"]):
        state = fold._apply_group(state, list(group), fold._Output())
    return state


entry_values = st.tuples(*[st.sampled_from(v) for v in VALUES.values()])
histories = st.lists(st.tuples(st.sampled_from([0, 0, 0, 0, 2]), st.lists(entry_values, min_size=1, max_size=4)), max_size=14)
# Mostly single entries, so that runs of them grow long.
runs = st.lists(st.tuples(st.just(0), st.lists(entry_values, min_size=1, max_size=1)), max_size=30)


@settings(max_examples=800, deadline=None)
@given(history=histories | runs, held=st.sampled_from([1, 3, 256]),
       start=st.none() | st.tuples(entry_values, st.sampled_from(["published", "unpublished", "archived", None])))
def test_deciding_entries_lead_to_the_same_state(history, held, start):
    groups = [[_entry(v, b, i, kind) for i, v in enumerate(values[: 1 if kind == 2 else None])]
              for b, (kind, values) in enumerate(history)]
    state = None
    if start:
        state = dict(zip(VALUES, start[0]), publishing_status=start[1], created_at=T0, updated_at=T0, tb=False, db=False)
        del state["published"]
    before, hot._HELD = hot._HELD, held
    try:
        few = list(hot.deciding(iter(groups)))
    finally:
        hot._HELD = before
    assert _state_after(state, few) == _state_after(state, [e for g in groups for e in g])


def test_few_entries_decide():
    rng = random.Random(5)
    one = lambda b, i: _entry([rng.choice(v) for v in VALUES.values()], b, i, 0)
    assert len(list(hot.deciding(iter([[one(0, i) for i in range(10_000)]])))) <= 8
    assert len(list(hot.deciding(iter([[one(b, 0)] for b in range(10_000)])))) <= 23


def _bodies(rng, n):
    """Imports in which film 1 has a third of all entries, and film 9 does not exist at first."""
    for i in range(n):
        body = []
        for _ in range(rng.randint(1, 12)):
            e = {"id": uid(rng.choice([1, 1, 1, 9, 9, 2, 3, 4, 5]))}
            for field, values in {"title": ["A", "B", " "], "description": ["d", "e"], "rating": [1, 4, 7],
                                  "published": [True, False], "subscriber_emails": [[], ["a@example.com"]]}.items():
                if rng.random() < 0.4:
                    e[field] = rng.choice(values)
            body.append(e)
        yield f"i{i:03}", i, body


def _events(bodies, size=10_000):
    return payload_events(assign_batches(typed_payload_entries(bodies), size))


def _rows(df):
    return sorted(df.collect(), key=str)


def test_split_films_equal_whole_ones(spark):
    configure(spark)
    films = films_df(spark, [film(1, title="Old"), film(2, emails=None), film(3, status="archived"), film(7)])
    bodies = payloads_df(spark, list(_bodies(random.Random(3), 90)))
    edits = spark.createDataFrame(
        [(n, uid(n % 3 * 4 + 1), T0 + timedelta(minutes=n * 9, seconds=30), "ed", *rest)
         for n, rest in enumerate([("C", None, None, None, None), ("", None, None, True, None),
                                   ("D", "f", Decimal(3), None, ["c@example.com"])] * 3)], FILM_EDIT_SCHEMA)
    events = _events(bodies, 5).unionByName(edit_events(edits))
    whole = apply_events(films, events)
    split = apply_events(films, events, hot_events=90)
    assert hot.hot_films(events, 90).count() == 2
    assert _rows(split.snapshot) == _rows(whole.snapshot)
    assert _rows(split.outcomes) == _rows(whole.outcomes)
    assert _rows(split.changes) == _rows(whole.changes)


def test_a_hot_film_is_spread_over_tasks(spark):
    configure(spark)
    films = films_df(spark, [film(1), film(2)])
    events = _events(payloads_df(spark, [(f"i{n:03}", n, [{"id": uid(1), "title": f"T{n}"}]) for n in range(400)]))
    result = apply_events(films, events, hot_events=50)
    tasks = result.fold.filter("out = 'E'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 6 and max(r["count"] for r in tasks) <= 120
    assert {r.id: r.title for r in result.snapshot.collect()} == {uid(1): "T399", uid(2): "A film title"}


def test_a_large_batch_of_films_leaves_the_merge_in_pieces():
    blank = dict.fromkeys(fold.FOLD_INPUT_COLUMNS)
    rows = [blank | {"rec": 0, "id": f"{n:05}", "title": "T", "created_at": T0} for n in range(10_000)]
    types = {"rec": pa.int32(), "id": pa.string(), "title": pa.string(), "created_at": pa.timestamp("us")}
    schema = pa.schema([(name, types.get(name, pa.null())) for name in fold.FOLD_INPUT_COLUMNS])
    pieces = list(fold.fold_events(iter([pa.RecordBatch.from_pylist(rows, schema=schema)])))
    assert max(p.num_rows for p in pieces) < 6000
    finals = [(r["id"], r["title"], r["created_at"]) for p in pieces for r in p.to_pylist()]
    assert finals == [(r["id"], "T", T0) for r in rows]
