"""Line imports run by run: small made-up feeds, and the sequential model on whole tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bulkmerge.plans import landed
from bulkmerge.plans.landed import import_landed_lines, take_up
from bulkmerge.spec import ENTRY_LINE_SCHEMA, IMPORT_RUN_SCHEMA
from tests import model
from tests.helpers import T0, by_id, entry, film, films_df, full_entry, uid
from tests.test_sequential_model import film_map, line_imports, model_map, rows


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def run(run_id, import_id, minutes, outcome="finished", size=10000):
    """A row of the run log by column name."""
    return dict(run_id=run_id, import_id=import_id, started_at=at(minutes), outcome=outcome, batch_size=size)


def table(spark, rows, schema):
    """Rows given by column name; columns not given are null."""
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def line(import_id, index, minutes, fields):
    return dict(import_id=import_id, entry_index=index, landed_at=at(minutes), element=json.dumps(fields))


@pytest.fixture
def written(monkeypatch, tmp_path):
    monkeypatch.setattr(landed, "new_dir", lambda spark, name: str(tmp_path / "out"))
    return tmp_path / "out"


def tables(spark, folder, films, lines, runs):
    films_df(spark, films).write.parquet(f"{folder}/films.parquet")
    table(spark, lines, ENTRY_LINE_SCHEMA).write.parquet(f"{folder}/entry_lines.parquet")
    table(spark, runs, IMPORT_RUN_SCHEMA).write.parquet(f"{folder}/import_runs.parquet")
    return str(folder)


def test_every_line_is_taken_up_by_the_first_run_after_it(spark, tmp_path, written):
    lines = [
        line("a", 1, 0, entry(1, title="Early")),
        line("a", 1, 0, entry(1, title="Early")),  # delivered twice
        line("a", 2, 7, entry(1, title="Late")),
        line("a", 3, 50, entry(1, rating=4.0)),  # after the last run
        line("b", 1, 1, full_entry(2)),  # its only run failed
        line("b", 2, 1, {"title": 1, "id": uid(3), "rating": []}),  # fatal: rating is no number
        line("c", 1, 10, entry(1, title="On time")),  # landed as its run starts
    ]
    runs = [run(1, "a", 5), run(2, "a", 20), run(3, "a", 30), run(4, "b", 5, "failed"), run(5, "c", 10)]
    films = by_id(import_landed_lines(spark, tables(spark, tmp_path / "in", [film(1)], lines, runs)))
    taken = {(r.import_id, r.entry_index): r.run_id for r in spark.read.parquet(f"{written}/taken_up").collect()}
    assert taken == {("a", 1): 1, ("a", 2): 2, ("a", 3): None, ("b", 1): None, ("b", 2): None, ("c", 1): 5}
    assert films[uid(1)]["title"] == "Late" and str(films[uid(1)]["rating"]) == "4.0"
    assert films[uid(1)]["updated_at"] == films[uid(2)]["created_at"] == at(50)
    changes = {(r.run_id, r.id) for r in spark.read.parquet(f"{written}/changes").collect()}
    assert changes == {(1, uid(1)), (5, uid(1)), (2, uid(1)), (None, uid(1)), (None, uid(2))}
    fatal = [tuple(r) for r in spark.read.parquet(f"{written}/quarantine").collect()]
    assert fatal == [(None, "b", 2, "type_error")]


def test_no_lines_leave_the_catalogue_as_it_is(spark, tmp_path, written):
    base = tables(spark, tmp_path / "in", [film(1)], [], [run(1, "a", 5)])
    assert by_id(import_landed_lines(spark, base)) == by_id(films_df(spark, [film(1)]))


def test_runs_of_the_same_time_go_by_their_number(spark):
    lines = table(spark, [line("a", 1, 5, {})], ENTRY_LINE_SCHEMA)
    runs = table(spark, [run(9, "a", 5), run(10, "a", 5), run(1, "a", 4)], IMPORT_RUN_SCHEMA)
    assert take_up(lines, runs).select(F.col("run.run_id")).first()[0] == 9


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_agrees_with_the_sequential_model(spark, data_root, name):
    base = f"{data_root}/{name}"
    left = {imp: typed for _, imp, typed in line_imports(base)}
    landed_at = {(r["import_id"], r["entry_index"]): r["landed_at"] for r in rows(f"{base}/entry_lines.parquet")}
    cat = model.Catalogue(rows(f"{base}/films.parquet"))
    finished = [r for r in rows(f"{base}/import_runs.parquet") if r["outcome"] == "finished" and r["import_id"] in left]
    for r in sorted(finished, key=lambda r: (r["started_at"], r["run_id"])):
        imp = r["import_id"]
        here = [e for e in left[imp] if landed_at[imp, e[0]] <= r["started_at"]]
        left[imp] = [e for e in left[imp] if landed_at[imp, e[0]] > r["started_at"]]
        cat.apply_import(f"{imp}#{r['run_id']}", r["started_at"], model.to_batches(here, r["batch_size"]), stop_on_fatal=False)
    for imp in sorted(left):
        cat.apply_import(imp, max(landed_at.values()), model.to_batches(left[imp], 10000), stop_on_fatal=False)
    assert film_map(import_landed_lines(spark, base)) == model_map(cat)
