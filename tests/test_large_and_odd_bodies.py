"""Request bodies of any size and shape, and numbers that keep their spelling."""

# All bodies below are made up for these tests.

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkmerge.plans.imports import payload_import, typed_line_entries, typed_payload_entries
from bulkmerge.session import configure
from bulkmerge.sources.payloads import check_payloads, count_entries, explode_entries
from bulkmerge.spec import ENTRY_LINE_SCHEMA, PAYLOAD_SCHEMA
from tests.helpers import T0, film, films_df, full_entry, payloads_df

SPELLINGS = ["2.0", "1.50", "1e3", "7", "-0", "12345678901234567890123456789012345678901234567890"]


@pytest.fixture(autouse=True)
def _conf(spark):
    configure(spark)


def test_an_array_larger_than_one_variant_is_imported(spark):
    """140,001 entries, 145 MB: each carries a long value under a key that means nothing."""
    element = ('{"id":"00000000-0000-4000-8000-%012d","title":"T","description":"D","rating":3,"note":"'
               + "x" * 930 + '"}')
    elements = F.transform(F.sequence(F.lit(0), F.lit(140_000)), lambda n: F.format_string(element, n))
    body = F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))
    one = spark.range(1).select(F.lit("large").alias("import_id"), F.lit(T0).cast("timestamp_ntz").alias("received_at"),
                                body.alias("body"))
    assert one.select(F.length("body")).first()[0] > 140_000_000
    assert [r.verdict for r in check_payloads(one).collect()] == ["accepted"]
    assert [r.entry_count for r in count_entries(one).collect()] == [140_001]
    assert payload_import(films_df(spark, []), one).snapshot.count() == 140_001


@pytest.mark.parametrize("body, verdict", [
    ("[]", "accepted"), (" \r\n[1]\t", "accepted"), ("[null]", "accepted"), ('[{"a":1,"a":2}]', "accepted"),
    ("{}", "not_array"), ("null", "not_array"), (' "[1]" ', "not_array"), ("7", "not_array"),
    ("", "invalid_json"), (" ", "invalid_json"), ("[1", "invalid_json"), ("[1] x", "invalid_json"),
    ('[1],"a"]', "invalid_json"), ("[1][2]", "invalid_json"), ("['a']", "invalid_json"), ("[NaN]", "invalid_json"),
    ('[{"title":01}]', "invalid_json"), ('[{"title":1.}]', "invalid_json"), ('[{"a":1},{"b":', "invalid_json"),
    ('["a\tb"]', "invalid_json"), ("[1,]", "invalid_json"), ("{'a':1}", "invalid_json"), ("{} {}", "invalid_json"),
])
def test_verdicts(spark, body, verdict):
    payloads = payloads_df(spark, [("i", 0, body)])
    assert [r.verdict for r in check_payloads(payloads).collect()] == [verdict]
    assert (typed_payload_entries(payloads).count() > 0) == (verdict == "accepted" and body != "[]")


def test_numbers_as_titles_keep_their_spelling(spark):
    elements = [f'{{"title": {n} , "description":{n}}}' for n in SPELLINGS]
    quoting = '{"title":"say \\"title\\": 2.0, twice","description":true}'
    body = spark.createDataFrame([("i", T0, "[" + ",".join([*elements, quoting]) + "]")], PAYLOAD_SCHEMA)
    lines = [("l", i, e, T0) for i, e in enumerate([*elements, quoting], 1)]
    for typed in (typed_payload_entries(body), typed_line_entries(spark.createDataFrame(lines, ENTRY_LINE_SCHEMA))):
        rows = typed.orderBy("entry_index").collect()
        assert [r.title for r in rows] == [*SPELLINGS, 'say "title": 2.0, twice']
        assert [r.description for r in rows] == [*SPELLINGS, "true"]
        assert not any(r.type_error for r in rows)
    assert explode_entries(payloads_df(spark, [("i", 0, '[{"title":7}]')])).first().element == '{"title":7}'


def test_entries_of_one_import_do_not_meet_in_one_task(spark):
    bodies = payloads_df(spark, [("i1", 0, [full_entry(n) for n in range(1, 401)])])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")  # makes the 400 entries a large table
    try:
        result = payload_import(films_df(spark, [film(1)]), bodies)
        plan = result.fold._jdf.queryExecution().toString()
        assert "BroadcastHashJoin [app_id" in plan and "SortMergeJoin [app_id" not in plan
        assert result.changes.filter("action = 'insert'").count() == 399
        result.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
