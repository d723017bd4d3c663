"""Notifications and the ledger on small inputs; every id, title and address is made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkmerge.operators import ledger
from bulkmerge.plans.imports import payload_import
from bulkmerge.session import configure
from bulkmerge.sources import payloads as src
from tests.helpers import entry, films_df, full_entry, payloads_df

A, B, C, D = (f"test-{x}@example.com" for x in "abcd")


@pytest.fixture(autouse=True)
def _conf(spark):
    configure(spark)


def test_ledger_start_finish_and_messages(spark):
    bodies = [("ok", 0, [full_entry(1), full_entry(2, rating=9)]), ("bad", 1, [full_entry(3), 7]), ("empty", 2, "[]")]
    payloads = payloads_df(spark, bodies)
    r = payload_import(films_df(spark, []), payloads)
    staged, _ = src.stage_ledger(payloads)
    accepted = src.accepted_payloads(payloads).select("import_id", F.col("received_at").alias("run_time"))
    msgs = ledger.collect_errors(r.errors(), accepted)
    rows = {x.id: x for x in ledger.update_ledger(staged, msgs, accepted, r.first_fatal).collect()}
    assert rows["ok"].started_at is not None and rows["ok"].finished_at >= rows["ok"].started_at
    assert rows["ok"].entry_errors == ["Error with entry #2: Rating must be between 1 and 5"]
    assert rows["bad"].started_at is not None and rows["bad"].finished_at is None
    assert rows["empty"].finished_at is not None and rows["empty"].entry_count == 0
    summary = {x.import_id: x for x in ledger.summarize_import(r.outcomes, accepted, msgs, r.first_fatal).collect()}
    assert (summary["ok"].inserted, summary["ok"].rejected, summary["ok"].messages) == (1, 1, 1)
    assert (summary["bad"].fatal, summary["bad"].skipped, summary["bad"].finished) == (1, 1, False)
    assert (summary["empty"].entries, summary["empty"].finished) == (0, True)
