"""Random small imports: the Spark import equals the sequential model, and keys stay unique."""

# All ids, titles, addresses and bodies below are made up for these tests.

from __future__ import annotations

import json
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bulkmerge.plans.imports import payload_import
from bulkmerge.session import configure
from tests import model
from tests.helpers import T0, film, films_df, payloads_df, uid

FIELD_VALUES = {
    "title": st.sampled_from([None, "A", "B", "", 7]),
    "description": st.sampled_from([None, "d1", "d2"]),
    "rating": st.sampled_from([None, 1, 2.5, 5, 5.5, 0.95, "3.0", "abc"]),
    "published": st.sampled_from([None, True, False, "yes", "off"]),
    "subscriber_emails": st.sampled_from([None, [], ["a@example.com"], ["b@example.com", "a@example.com"]]),
}

entries = st.one_of(
    st.fixed_dictionaries(
        {"id": st.sampled_from([uid(1), uid(2), uid(3), uid(4), None])},
        optional=FIELD_VALUES,
    ),
    st.just(7),
)
imports = st.lists(st.lists(entries, min_size=0, max_size=6), min_size=1, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=imports, size=st.integers(min_value=1, max_value=4),
       statuses=st.lists(st.sampled_from(["published", "unpublished", "archived"]), min_size=2, max_size=2))
def test_random_imports_match_model(spark, bodies, size, statuses):
    configure(spark)
    stored = [film(1, status=statuses[0]), film(2, status=statuses[1], emails=None)]
    rows = [(f"i{n}", n, body) for n, body in enumerate(bodies)]
    r = payload_import(films_df(spark, stored), payloads_df(spark, rows), size=size)
    cat = model.Catalogue([dict(zip(("id", "title", "description", "rating", "publishing_status",
                                     "subscriber_emails", "created_at", "updated_at"), f)) for f in stored])
    for imp, minutes, body in rows:
        cat.apply_import(imp, T0 + timedelta(minutes=minutes), model.payload_batches(json.dumps(body), size))
    got = {x.id: (x.title, x.description, x.rating, x.publishing_status, x.subscriber_emails, x.updated_at)
           for x in r.snapshot.collect()}
    want = {k: (v["title"], v["description"], v["rating"], v["publishing_status"], v["subscriber_emails"],
                v["updated_at"]) for k, v in cat.rows.items()}
    assert got == want
    assert {(o.import_id, o.batch_index, o.entry_index): o.action for o in r.outcomes.collect()} == cat.outcomes
    assert r.snapshot.count() == len(got)
    spark.catalog.clearCache()
