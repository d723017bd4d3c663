"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.session import work_dir

#: Most key rows that may be broadcast; at 16 to 32 bytes a row this stays under 32 MB.
BROADCAST_ROWS = 1_000_000
#: Text handed to a Python task at once. Spark's own limit is 64 MB, of which both sides keep several copies.
BATCH_BYTES = 4 << 20


def with_small_batches(df: DataFrame) -> DataFrame:
    """`df`, after telling its session to hand rows to Python tasks in batches of about BATCH_BYTES.

    A single longer text still comes whole.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written once as Parquet under the shared folder and read back.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    with_small_batches(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_shuffled(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """`keys` marked for broadcast if they are counted to be at most `limit` rows, else unchanged."""
    return F.broadcast(keys) if keys.count() <= limit else keys


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return with_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))
