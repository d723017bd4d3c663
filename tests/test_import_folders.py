"""How tables with a folder for each import are listed."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from bulkmerge.session import configure


def test_many_import_folders_are_listed_by_few_tasks(spark, tmp_path):
    configure(spark)
    for i in range(300):
        (tmp_path / f"import_id=i{i}").mkdir()
        pq.write_table(pa.table({"n": [i]}), tmp_path / f"import_id=i{i}" / "part-0.parquet")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        table = spark.read.schema("n long, import_id string").parquet(str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) < 300
    assert table.distinct().count() == 300
