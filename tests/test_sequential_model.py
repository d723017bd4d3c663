"""The Spark import jobs agree with a plain sequential model on the real tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bulkmerge.plans.imports import (
    edit_import, line_import, load, payload_import, replay_import, timeline_import,
)
from tests import model

DATASETS = ["sf0.01", "odd"]


def rows(path):
    return pq.read_table(path).to_pylist()


def film_map(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d["id"]] = tuple(d[k] for k in ("title", "description", "rating", "publishing_status",
                                             "subscriber_emails", "created_at", "updated_at"))
    return out


def model_map(cat):
    return {
        fid: (r["title"], r["description"], r["rating"], r["publishing_status"], r["subscriber_emails"],
              r["created_at"], r["updated_at"])
        for fid, r in cat.rows.items()
    }


def accepted(base):
    seen = {}
    for p in rows(f"{base}/payloads.parquet"):
        seen.setdefault(p["import_id"], p)
    return sorted(
        (p for p in seen.values() if model.verdict(p["body"]) == "accepted"),
        key=lambda p: (p["received_at"], p["import_id"]),
    )


def line_imports(base):
    seen = {}
    for r in rows(f"{base}/entry_lines.parquet"):
        seen.setdefault((r["import_id"], r["entry_index"]), r)
    imports = {}
    for (imp, idx), r in seen.items():
        imports.setdefault(imp, []).append(r)
    out = []
    for imp, lines in imports.items():
        t = max(r["landed_at"] for r in lines)
        typed = []
        for r in lines:
            ok, v = model.parse(r["element"])
            e, te = model.type_entry(v if ok else None)
            typed.append((r["entry_index"], e, te or not ok))
        out.append((t, imp, sorted(typed, key=lambda x: x[0])))
    return sorted(out, key=lambda x: (x[0], x[1]))


def distinct_edits(base):
    seen = {}
    for r in rows(f"{base}/film_edits.parquet"):
        seen.setdefault(r["edit_id"], r)
    return sorted((e for e in seen.values() if e["film_id"] is not None), key=lambda e: (e["edited_at"], e["edit_id"]))


@pytest.mark.parametrize("singles", [False, True])
@pytest.mark.parametrize("name", DATASETS)
def test_payload_import(spark, data_root, name, singles):
    base = f"{data_root}/{name}"
    films, payloads = load(spark, base, "films", "payloads")
    r = payload_import(films, payloads, relational_singles=singles)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    for p in accepted(base):
        cat.apply_import(p["import_id"], p["received_at"], model.payload_batches(p["body"]))
    assert film_map(r.snapshot) == model_map(cat)
    got = {(o.import_id, o.batch_index, o.entry_index): o.action for o in r.outcomes.collect()}
    assert got == cat.outcomes
    msgs = {}
    for e in r.errors().collect():
        msgs.setdefault(e.import_id, []).append((e.batch_index, e.entry_index, e.rule_order, e.message))
    for imp, lst in cat.messages.items():
        assert sorted(msgs.get(imp, [])) == sorted(lst)
    fatal = {x.app_id for x in r.first_fatal.collect()}
    assert fatal == cat.fatal_apps


@pytest.mark.parametrize("name", DATASETS)
def test_overlapping_batches(spark, data_root, name):
    base = f"{data_root}/{name}"
    films, payloads = load(spark, base, "films", "payloads")
    r = payload_import(films, payloads, size=333, overlap=True)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    for p in accepted(base):
        cat.apply_import(p["import_id"], p["received_at"], model.payload_batches(p["body"], 333, True))
    assert film_map(r.snapshot) == model_map(cat)


@pytest.mark.parametrize("name", DATASETS)
def test_line_import_quarantines(spark, data_root, name):
    base = f"{data_root}/{name}"
    films, lines = load(spark, base, "films", "entry_lines")
    r = line_import(films, lines)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    for t, imp, typed in line_imports(base):
        cat.apply_import(imp, t, model.to_batches(typed, 10000), stop_on_fatal=False)
    assert film_map(r.snapshot) == model_map(cat)
    q = {(x.import_id, x.entry_index): x.reason for x in r.outcomes.filter(F.col("action") == "fatal").collect()}
    assert q == cat.quarantine


@pytest.mark.parametrize("singles", [False, True])
@pytest.mark.parametrize("name", DATASETS)
def test_direct_edits(spark, data_root, name, singles):
    base = f"{data_root}/{name}"
    films, edits = load(spark, base, "films", "film_edits")
    r = edit_import(films, edits, relational_singles=singles)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    actions = {e["edit_id"]: cat.apply_edit(e) for e in distinct_edits(base)}
    assert film_map(r.snapshot) == model_map(cat)
    got = {o.app_seq: o.action for o in r.outcomes.collect()}
    assert got == actions


@pytest.mark.parametrize("name", DATASETS)
def test_replay_run_log(spark, data_root, name):
    base = f"{data_root}/{name}"
    films, payloads, runs = load(spark, base, "films", "payloads", "import_runs")
    r = replay_import(films, payloads, runs)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    bodies = {p["import_id"]: p["body"] for p in accepted(base)}
    finished = sorted(
        (x for x in rows(f"{base}/import_runs.parquet") if x["outcome"] == "finished" and x["import_id"] in bodies),
        key=lambda x: (x["started_at"], x["run_id"]),
    )
    for run in finished:
        app = f"{run['import_id']}#{run['run_id']}"
        cat.apply_import(app, run["started_at"], model.payload_batches(bodies[run["import_id"]], run["batch_size"]))
    assert film_map(r.snapshot) == model_map(cat)


@pytest.mark.parametrize("name", DATASETS)
def test_catalogue_timeline(spark, data_root, name):
    base = f"{data_root}/{name}"
    films, payloads, lines, edits = load(spark, base, "films", "payloads", "entry_lines", "film_edits")
    r = timeline_import(films, payloads, lines, edits)
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    events = []
    for p in accepted(base):
        events.append(((p["received_at"], 0, 0, p["import_id"]), "p", p))
    for t, imp, typed in line_imports(base):
        events.append(((t, 1, 0, imp), "l", typed))
    for e in distinct_edits(base):
        events.append(((e["edited_at"], 2, e["edit_id"], ""), "e", e))
    for key, kind, ev in sorted(events, key=lambda x: x[0]):
        if kind == "p":
            cat.apply_import(ev["import_id"], ev["received_at"], model.payload_batches(ev["body"]))
        elif kind == "l":
            cat.apply_import(key[3], key[0], model.to_batches(ev, 10000), stop_on_fatal=False)
        else:
            cat.apply_edit(ev)
    assert film_map(r.snapshot) == model_map(cat)
