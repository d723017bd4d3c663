"""Import semantics on small hand-built inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bulkmerge.plans.imports import payload_import
from bulkmerge.plans.jobs import notify_subscribers
from bulkmerge.session import configure
from bulkmerge.sources.payloads import check_payloads, count_entries
from tests.helpers import by_id, entry, film, films_df, full_entry, payloads_df, uid


@pytest.fixture(autouse=True)
def _conf(spark):
    configure(spark)


def run(spark, films, bodies, **kw):
    return payload_import(films_df(spark, films), payloads_df(spark, bodies), **kw)


def outcomes(r):
    return {(o.import_id, o.entry_index): o.action for o in r.outcomes.collect()}


def messages(r):
    return [m.message for m in r.errors().orderBy("batch_index", "entry_index", "rule_order").collect()]


def test_three_new_entries_give_three_rows(spark):
    r = run(spark, [], [("i1", 0, [full_entry(1), full_entry(2), full_entry(3, published=True)])])
    snap = by_id(r.snapshot)
    assert set(snap) == {uid(1), uid(2), uid(3)}
    assert snap[uid(1)]["publishing_status"] == "unpublished"
    assert snap[uid(3)]["publishing_status"] == "published"


def test_upsert_retitles_and_inserts(spark):
    r = run(spark, [film(1, title="The old title")], [("i1", 0, [entry(1, title="A new title"), full_entry(2)])])
    snap = by_id(r.snapshot)
    assert snap[uid(1)]["title"] == "A new title"
    assert snap[uid(1)]["publishing_status"] == "published"
    assert snap[uid(1)]["created_at"] != snap[uid(1)]["updated_at"]
    assert len(snap) == 2


def test_invalid_entries_give_ordered_messages_and_no_rows(spark):
    body = [full_entry(1, title=None), full_entry(2, description=None), full_entry(3, rating=5.5)]
    r = run(spark, [], [("i1", 0, body)])
    assert r.snapshot.count() == 0
    assert messages(r) == [
        "Error with entry #1: Title cannot be blank",
        "Error with entry #2: Description cannot be blank",
        "Error with entry #3: Rating must be between 1 and 5",
    ]


@pytest.mark.parametrize(
    "status,flag,expected",
    [
        ("unpublished", True, "published"), ("unpublished", False, "unpublished"), ("unpublished", None, "unpublished"),
        ("published", True, "published"), ("published", False, "archived"), ("published", None, "published"),
        ("archived", True, "published"), ("archived", False, "unpublished"), ("archived", None, "archived"),
    ],
)
def test_status_transitions(spark, status, flag, expected):
    e = entry(1, title="Changed") if flag is None else entry(1, title="Changed", published=flag)
    r = run(spark, [film(1, status=status)], [("i1", 0, [e])])
    assert by_id(r.snapshot)[uid(1)]["publishing_status"] == expected


def test_new_film_status_from_flag(spark):
    r = run(spark, [], [("i1", 0, [full_entry(1, published=True), full_entry(2, published=False), full_entry(3)])])
    snap = by_id(r.snapshot)
    assert [snap[uid(i)]["publishing_status"] for i in (1, 2, 3)] == ["published", "unpublished", "unpublished"]


def test_false_twice_archives_then_unpublishes(spark):
    bodies = [("i1", 0, [entry(1, published=False)]), ("i2", 1, [entry(1, published=False)])]
    r = run(spark, [film(1, status="published")], bodies)
    assert by_id(r.snapshot)[uid(1)]["publishing_status"] == "unpublished"


def test_null_fields_keep_and_lists_compare_in_order(spark):
    films = [film(1, emails=["a@example.com", "b@example.com"]), film(2, emails=None), film(3)]
    body = [entry(1, subscriber_emails=["b@example.com", "a@example.com"]), entry(2, subscriber_emails=[]), entry(3)]
    r = run(spark, films, [("i1", 0, body)])
    assert outcomes(r) == {("i1", 1): "update", ("i1", 2): "update", ("i1", 3): "unchanged"}
    snap = by_id(r.snapshot)
    assert snap[uid(2)]["subscriber_emails"] == []
    assert snap[uid(3)]["updated_at"] == snap[uid(3)]["created_at"]


def test_one_update_per_key_and_batch(spark):
    body = [entry(1, title="New title"), entry(1, rating=4.0)]
    one = by_id(run(spark, [film(1)], [("i1", 0, body)]).snapshot)[uid(1)]
    assert (one["title"], one["rating"]) == ("A film title", Decimal("4.0"))
    each = by_id(run(spark, [film(1)], [("i1", 0, body)], size=1).snapshot)[uid(1)]
    assert (each["title"], each["rating"]) == ("New title", Decimal("4.0"))


def test_superseded_and_unchanged(spark):
    body = [entry(1, title="X"), entry(1, title="A film title"), entry(1, title="Y")]
    r = run(spark, [film(1)], [("i1", 0, body)])
    assert outcomes(r) == {("i1", 1): "superseded", ("i1", 2): "unchanged", ("i1", 3): "update"}


def test_insert_then_patch_depends_on_batches(spark):
    body = [full_entry(1), entry(1, title="Patched")]
    r = run(spark, [], [("i1", 0, body)])
    assert outcomes(r) == {("i1", 1): "insert", ("i1", 2): "reject"}
    assert len(messages(r)) == 2
    r1 = run(spark, [], [("i1", 0, body)], size=1)
    assert outcomes(r1) == {("i1", 1): "insert", ("i1", 2): "update"}
    assert by_id(r1.snapshot)[uid(1)]["title"] == "Patched"


def test_two_new_entries_for_one_id_are_fatal(spark):
    r = run(spark, [], [("i1", 0, [full_entry(1), full_entry(1, title="Other"), full_entry(2)])])
    assert r.snapshot.count() == 0
    assert outcomes(r) == {("i1", 1): "fatal", ("i1", 2): "fatal", ("i1", 3): "skipped"}


@pytest.mark.parametrize(
    "bad",
    [full_entry(None), full_entry("x"), full_entry(9, rating=10), full_entry(9, rating="abc"), 7, None],
)
def test_fatal_entries_stop_the_import(spark, bad):
    body = [full_entry(1), full_entry(2), bad, full_entry(3)]
    r = run(spark, [], [("i1", 0, body)], size=2)
    assert set(by_id(r.snapshot)) == {uid(1), uid(2)}
    got = outcomes(r)
    assert got[("i1", 3)] == "fatal" and got[("i1", 4)] == "skipped"
    assert [x.app_id for x in r.first_fatal.collect()] == ["i1"]


def test_rating_rounding(spark):
    body = [full_entry(1, rating=0.94), full_entry(2, rating=0.95), full_entry(3, rating=5.04),
            full_entry(4, rating=5.05), full_entry(5, rating="2.5")]
    r = run(spark, [], [("i1", 0, body)])
    snap = by_id(r.snapshot)
    assert set(snap) == {uid(2), uid(3), uid(5)}
    assert [snap[uid(i)]["rating"] for i in (2, 3, 5)] == [Decimal("1.0"), Decimal("5.0"), Decimal("2.5")]
    r2 = run(spark, [], [("i1", 0, [full_entry(6, rating=9.95)])])
    assert outcomes(r2) == {("i1", 1): "fatal"}


def test_uuid_spellings_match_stored_row(spark):
    spelled = uid(1).replace("-", "").upper()
    r = run(spark, [film(1)], [("i1", 0, [entry(spelled, title="New"), entry("{" + uid(1) + "}", rating=3)])])
    snap = by_id(r.snapshot)
    assert len(snap) == 1


def test_flag_words(spark):
    films = [film(i, status="unpublished") for i in range(1, 6)]
    body = [entry(1, published="yes"), entry(2, published="F"), entry(3, published=1), entry(4, published=" On "),
            entry(5, published="maybe")]
    r = run(spark, films, [("i1", 0, body)], size=1)
    got = outcomes(r)
    assert got[("i1", 5)] == "fatal"
    snap = by_id(r.snapshot)
    assert [snap[uid(i)]["publishing_status"] for i in (1, 3, 4)] == ["published"] * 3


def test_blank_title_is_imported(spark):
    r = run(spark, [], [("i1", 0, [full_entry(1, title="")])])
    assert by_id(r.snapshot)[uid(1)]["title"] == ""


def test_payload_shapes(spark):
    bodies = [("a", 0, "[]"), ("b", 1, "{}"), ("c", 2, "null"), ("d", 3, "[] x"), ("e", 4, "[{'id':1}]"),
              ("f", 5, "[}"), ("g", 6, " \n[1, {\"a\":1,\"a\":2}]\t"), ("h", 7, ""), ("i", 8, "   ")]
    p = payloads_df(spark, bodies)
    v = {r.import_id: (r.verdict, r.message) for r in check_payloads(p).collect()}
    assert v["a"] == ("accepted", None)
    assert v["b"][0] == v["c"][0] == "not_array"
    for k in "defhi":
        assert v[k] == ("invalid_json", "Entries contains invalid JSON")
    assert v["g"][0] == "accepted"
    counts = {r.import_id: r.entry_count for r in count_entries(p).collect()}
    assert counts == {"a": 0, "g": 2}


def test_empty_import_finishes(spark):
    r = run(spark, [], [("i1", 0, "[]")])
    assert r.first_fatal.count() == 0 and r.outcomes.count() == 0


def test_messages_sort_numerically(spark):
    body = [full_entry(i, rating=5.5) for i in range(1, 13)]
    r = run(spark, [], [("i1", 0, body)])
    from bulkmerge.operators.ledger import collect_errors

    msgs = collect_errors(r.errors(), spark.createDataFrame([("i1",)], "import_id string")).first().messages
    assert msgs[1].startswith("Error with entry #2:") and msgs[9].startswith("Error with entry #10:")


def test_overlapping_batches_apply_boundary_twice(spark):
    body = [entry(2, title="x"), entry(3, title="y"), entry(1, published=False)]
    films = [film(1, status="published"), film(2), film(3)]
    plain = by_id(run(spark, films, [("i1", 0, body)], size=2).snapshot)[uid(1)]
    overlap = by_id(run(spark, films, [("i1", 0, body)], size=2, overlap=True).snapshot)[uid(1)]
    assert plain["publishing_status"] == "archived"
    assert overlap["publishing_status"] == "unpublished"
    bad = [full_entry(1), full_entry(2), full_entry(3, rating=7)]
    r = run(spark, [], [("i1", 0, bad)], size=2, overlap=True)
    assert len(messages(r)) == 2


def test_earlier_voided_batch_leaves_id_absent(spark):
    """A voided insert does not count as creating the id; a later double insert is then fatal."""
    first = [full_entry(1), 7]
    second = [full_entry(1, title="A"), full_entry(1, title="B")]
    r = run(spark, [], [("i1", 0, first), ("i2", 1, second)])
    assert {x.app_id for x in r.first_fatal.collect()} == {"i1", "i2"}
    assert r.snapshot.count() == 0


def test_earlier_live_insert_makes_later_entries_updates(spark):
    first = [full_entry(1)]
    second = [full_entry(1, title="A"), full_entry(1, title="B")]
    r = run(spark, [], [("i1", 0, first), ("i2", 1, second)])
    assert r.first_fatal.count() == 0
    assert by_id(r.snapshot)[uid(1)]["title"] == "B"
    assert outcomes(r)[("i2", 1)] == "superseded"


def test_chained_voiding_across_imports(spark):
    """i2 is fatal only because i1 was; i3 then depends on i2 being voided."""
    i1 = [full_entry(1), full_entry(1)]
    i2 = [full_entry(1), full_entry(2), 7]
    i3 = [full_entry(2, title="P"), full_entry(2, title="Q")]
    r = run(spark, [], [("i1", 0, i1), ("i2", 1, i2), ("i3", 2, i3)])
    assert {x.app_id for x in r.first_fatal.collect()} == {"i1", "i2", "i3"}
    i2ok = [full_entry(1), full_entry(2)]
    r2 = run(spark, [], [("i1", 0, i1), ("i2", 1, i2ok), ("i3", 2, i3)])
    assert {x.app_id for x in r2.first_fatal.collect()} == {"i1"}
    assert by_id(r2.snapshot)[uid(2)]["title"] == "Q"


@pytest.mark.parametrize("unrelated", [[], [("i2", 1, [full_entry(8), full_entry(8)])]])
def test_outcomes_do_not_depend_on_other_imports(spark, unrelated):
    r = run(spark, [], [("i1", 0, [full_entry(1), full_entry(1), 7])] + unrelated)
    assert [outcomes(r)["i1", i] for i in (1, 2, 3)] == ["fatal", "fatal", "fatal"]


@pytest.mark.parametrize(
    "fields",
    [{"subscriber_emails": ["a@b.c", None]}, {"subscriber_emails": [None]}, {"published": 1.0}, {"id": uid(1) + "\n"}],
)
def test_near_misses_are_type_errors(spark, fields):
    r = run(spark, [film(1)], [("i1", 0, [entry(1) | fields])])
    assert outcomes(r)["i1", 1] == "fatal"


def test_no_messages_leave_an_empty_outbox(spark, tmp_path):
    films_df(spark, [film(1)]).write.parquet(f"{tmp_path}/films.parquet")
    payloads_df(spark, [("i1", 0, [])]).write.parquet(f"{tmp_path}/payloads.parquet")
    assert notify_subscribers(spark, str(tmp_path)).count() == 0
