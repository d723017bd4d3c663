"""Streams over several landed files agree with the batch jobs, across restarts and replays."""

# All ids, titles, addresses and bodies below are made up for these tests.

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bulkmerge.operators.ledger import track_import
from bulkmerge.plans.imports import edit_import, payload_import, typed_line_entries
from bulkmerge.session import configure
from bulkmerge.spec import ENTRY_LINE_SCHEMA, FILM_EDIT_SCHEMA, FILM_SCHEMA, IMPORT_RUN_SCHEMA, PAYLOAD_SCHEMA
from bulkmerge.streaming.edits import run_edit_stream
from bulkmerge.streaming.feeds import run_run_tracking_stream, run_typed_lines_stream
from tests.helpers import T0, film, full_entry, entry, uid


@pytest.fixture(autouse=True)
def _conf(spark):
    configure(spark)


def land(folder, name, rows, schema, order):
    """Write one landed file; `order` fixes the arrival (modification time) order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    table = pa.Table.from_pylist(rows, schema=_arrow(schema))
    pq.write_table(table, path)
    t = 1_700_000_000 + order * 100
    os.utime(path, (t, t))
    return path


def _arrow(schema):
    types = {"string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "bigint": pa.int64(), "int": pa.int32(),
             "decimal(2,1)": pa.decimal128(2, 1), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])


def payload(imp, minutes, entries):
    body = entries if isinstance(entries, str) else json.dumps(entries)
    return {"import_id": imp, "received_at": T0 + timedelta(minutes=minutes), "body": body}


def films_file(folder, rows):
    cols = [f.name for f in FILM_SCHEMA.fields]
    return land(folder, "films", [dict(zip(cols, r)) for r in rows], FILM_SCHEMA, 0)


def snapshot_rows(df):
    return sorted(tuple(r) for r in df.select(*[f.name for f in FILM_SCHEMA.fields]).collect())


PAYLOAD_FILES = [
    [payload("a", 0, [entry(1, published=False), full_entry(2)])],
    [payload("b", 1, [entry(1, published=False), entry(2, title="Renamed")]),
     payload("a", 0, [entry(1, published=False), full_entry(2)])],
    [payload("c", 2, [full_entry(3, subscriber_emails=["x@example.com", "x@example.com", " "])]),
     payload("d", 3, "[}")],
]


def _land_payloads(root, files):
    inbox = os.path.join(root, "inbox")
    for i, rows in enumerate(files):
        land(inbox, f"p{i}", rows, PAYLOAD_SCHEMA, i + 1)
    return inbox


def _batch_snapshot(spark, films_path, inbox):
    films = spark.read.schema(FILM_SCHEMA).parquet(films_path)
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(inbox)
    return payload_import(films, payloads)


def test_typed_lines_stream_drops_late_redeliveries(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(root, "lines")
    def line(i, text, hours):
        return {"import_id": "L", "entry_index": i, "element": text, "landed_at": T0 + timedelta(hours=hours)}

    first = [line(1, json.dumps(full_entry(1)), 0), line(2, "not json", 1)]
    second = [line(3, json.dumps(entry(1, title="B")), 2), line(1, json.dumps(full_entry(1)), 0)]
    land(inbox, "l0", first, ENTRY_LINE_SCHEMA, 1)
    land(inbox, "l1", second, ENTRY_LINE_SCHEMA, 2)
    got = run_typed_lines_stream(spark, inbox, os.path.join(root, "out"), files_per_trigger=1)
    want = typed_line_entries(spark.read.schema(ENTRY_LINE_SCHEMA).parquet(inbox))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.count() == 3


def test_run_tracking_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox = os.path.join(root, "runs")
    def run(rid, imp, start, end, outcome):
        finished = None if end is None else T0 + timedelta(minutes=end)
        return {"run_id": rid, "import_id": imp, "started_at": T0 + timedelta(minutes=start),
                "finished_at": finished, "outcome": outcome, "batch_size": 10000}

    land(inbox, "r0", [run(1, "a", 0, 1, "finished"), run(2, "b", 0, None, "failed")], IMPORT_RUN_SCHEMA, 1)
    land(inbox, "r1", [run(3, "a", 5, 6, "failed"), run(4, "b", 2, 3, "finished")], IMPORT_RUN_SCHEMA, 2)
    got = run_run_tracking_stream(spark, inbox, os.path.join(root, "out"), files_per_trigger=1)
    want = track_import(spark.read.schema(IMPORT_RUN_SCHEMA).parquet(inbox))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    a = {r.import_id: r for r in got.collect()}["a"]
    assert a.finished_at == T0 + timedelta(minutes=1) and a.attempts == 2 and a.failures == 1


def test_edit_stream_reorders_late_edits(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    films_path = films_file(os.path.join(root, "films"), [film(1, title="Old")])
    inbox = os.path.join(root, "edits")
    def edit(eid, minutes, **kw):
        row = {"edit_id": eid, "film_id": uid(1), "edited_at": T0 + timedelta(minutes=minutes), "editor": "console",
               "title": None, "description": None, "rating": None, "published": None, "subscriber_emails": None}
        row.update(kw)
        return row

    land(inbox, "e0", [edit(2, 10, title="Second")], FILM_EDIT_SCHEMA, 1)
    land(inbox, "e1", [edit(1, 5, title="First", rating=Decimal("4.0")), edit(2, 10, title="Second")],
         FILM_EDIT_SCHEMA, 2)
    streamed = run_edit_stream(spark, inbox, films_path, os.path.join(root, "out"), files_per_trigger=1)
    films = spark.read.schema(FILM_SCHEMA).parquet(films_path)
    batch = edit_import(films, spark.read.schema(FILM_EDIT_SCHEMA).parquet(inbox)).snapshot
    assert snapshot_rows(streamed) == snapshot_rows(batch)
    row = streamed.collect()[0]
    assert (row.title, row.rating) == ("Second", Decimal("4.0"))
