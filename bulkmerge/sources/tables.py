"""Read the catalogue's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkmerge.spec import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` under `base_dir`; the catalogue's own tables use a declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
