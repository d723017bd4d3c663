"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_REQUIRED_CONF = {
    # JSON objects may repeat a key; the last value counts, as in a jsonb column.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Small tables kept in memory get few partitions. Runs read them many times, each time with a task for every one.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # An outbox has a folder for each import. Spark would start up to 10,000 tasks to list them, most for a single folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the import semantics depend on."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables.

    Uses the cluster's `spark.checkpoint.dir` (a shared, fault-tolerant folder).
    Only a local session without one (as in tests) gets a fresh folder of its
    own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared, fault-tolerant storage "
            "(for example an HDFS or object-store folder) before running bulkmerge jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bulkmerge-"))
    return sc.getCheckpointDir()


def standing_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder that every run of a job over the tables of `base_dir` adds to.

    It lies under `spark.checkpoint.dir`, so later applications find it again; without that setting it
    lasts as long as the session.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    tables = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{(configured or work_dir(spark)).rstrip('/')}/standing/{name}-{tables}"


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one job's outputs."""
    import uuid

    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
