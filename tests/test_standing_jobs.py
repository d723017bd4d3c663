"""Jobs that go on from an earlier catalogue: resumed, retried, withdrawn and daily imports, and comparisons."""

# All ids, titles and bodies below are made up for these tests.

from __future__ import annotations

import os

import pytest
from bulkmerge.plans.imports import load, payload_import
from tests.helpers import  entry, film, films_df, full_entry, payloads_df
from tests.model import Catalogue, payload_batches, verdict

DAY = 24 * 60
BODIES = [
    # Stops in its second batch of two: film 2 is new and named twice.
    ("i1", 0, [entry(1, title="One"), full_entry(3), full_entry(2, title="A"), full_entry(2, title="B"), entry(1, title="Late"), entry(9, rating=9)]),
    # Stops at once; its other entry creates film 2, and its next batch changes it.
    ("i2", 5, [7, full_entry(2, title="C"), entry(2, title="D"), entry(1, rating=4)]),
    ("i3", DAY, [entry(4, title="Too early"), full_entry(5, subscriber_emails=[])]),
    ("i4", DAY + 1, "{}"),
    ("i5", 2 * DAY, [full_entry(4), entry(1, title="One")]),
    ("i6", 2 * DAY + 1, []),
    ("i7", 4 * DAY, [entry(5, published=True), full_entry(None), entry(4, rating=7)]),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("standing"))
    films_df(spark, [film(1), film(6, emails=None)]).write.parquet(f"{folder}/films.parquet")
    payloads = payloads_df(spark, BODIES)
    payloads.union(payloads.limit(2)).write.parquet(f"{folder}/payloads.parquet")
    return folder


def resumed_by_the_model(films, payloads, size):
    """The catalogue after all imports and then, import by import, the batches that fatal entries kept back."""
    catalogue = Catalogue(films)
    accepted = sorted({(p["received_at"], p["import_id"], p["body"]) for p in payloads if verdict(p["body"]) == "accepted"})
    for at, name, body in accepted:
        catalogue.apply_import(name, at, payload_batches(body, size))
    stopped = [x for x in accepted if x[1] in catalogue.fatal_apps]
    first = {}
    for (name, batch, _), action in catalogue.outcomes.items():
        if action == "fatal":
            first[name] = min(batch, first.get(name, batch))
    for _, name, body in stopped:
        rest = [b for b in payload_batches(body, size) if b[0] >= first[name]]
        catalogue.apply_import(name, accepted[-1][0], rest, stop_on_fatal=False)
    return catalogue, stopped


def test_a_small_import_takes_few_tasks(spark, base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        films, payloads = load(spark, base, "films", "payloads")
        result = payload_import(films, payloads)
        assert result.outcomes.count() > 0
        assert result.fold.rdd.getNumPartitions() < 10
        result.release()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
