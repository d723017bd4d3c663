"""Reports checked against brute-force computations on small made-up rows."""

from __future__ import annotations

from datetime import timedelta

import pytest

from bulkmerge.operators import insights
from bulkmerge.session import configure
from bulkmerge.sources import payloads as src
from bulkmerge.spec import ENTRY_LINE_SCHEMA
from tests.helpers import T0, full_entry, payloads_df

# Import ids, positions and landing times below are made up for these tests.
LANDINGS = {
    "m": [(1, 50), (2, 10), (3, 40), (4, 5), (5, 60), (6, 20), (7, 20), (9, 1)],
    "n": [(10, 0), (11, 30)],
    "o": [(3, 7)],
}


def brute_force():
    out = {}
    for imp, rows in LANDINGS.items():
        delays = []
        for idx, minute in rows:
            later = [m for i, m in rows if i > idx]
            if later and minute > min(later):
                delays.append((minute - min(later)) * 60.0)
        out[imp] = (len(rows), len(delays), max(delays) if delays else 0.0)
    return out


@pytest.mark.parametrize("chunk", [2, 3, 1 << 16])
def test_entry_lateness_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(insights, "LATENESS_CHUNK", chunk)
    rows = [(imp, idx, "{}", T0 + timedelta(minutes=m)) for imp, lst in LANDINGS.items() for idx, m in lst]
    lines = spark.createDataFrame(rows, ENTRY_LINE_SCHEMA)
    got = {r.import_id: (r.lines, r.late_lines, r.max_late_seconds) for r in insights.entry_lateness(lines).collect()}
    assert got == brute_force()


def test_explode_entries_types_and_refusals(spark):
    configure(spark)
    bodies = [("a", 0, '[{"id": null}, 7, null, [1], "s", true, 1.5]'), ("b", 1, "{}"), ("c", 2, "[1,"),
              ("d", 3, [full_entry(1)])]
    p = payloads_df(spark, bodies)
    types = [r.element_type for r in src.explode_entries(src.accepted_payloads(p)).orderBy("import_id", "entry_index")
             .collect()]
    assert types == ["object", "number", "null", "array", "string", "boolean", "number", "object"]
    ledger, refused = src.stage_ledger(p)
    assert sorted(r.id for r in ledger.collect()) == ["a", "d"]
    assert sorted((r.import_id, r.verdict) for r in refused.collect()) == [("b", "not_array"), ("c", "invalid_json")]
    assert all(r.entry_errors == [] and r.started_at is None for r in ledger.collect())
