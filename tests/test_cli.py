"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import tempfile

from bulkmerge.__main__ import available_jobs, main


def test_every_job_is_reachable():
    names = available_jobs()
    assert {"import_payloads", "stream_imports", "assign_batches", "catalogue_versions"} <= set(names)


def test_run_job_to_folder(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/published"
    main(["filter_status", f"{data_root}/sf0.001", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {r.publishing_status for r in rows} == {"published"}
