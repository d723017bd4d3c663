"""From raw documents to a training mix: quality, duplicates, benchmark passages, source shares.

Run it over a folder of tables with `run(spark, folder)`, or stage by stage with `STAGES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkmerge.llm.contamination import without_benchmark_passages
from bulkmerge.llm.exact_duplicates import without_exact_duplicates
from bulkmerge.llm.mixing import mixed_documents
from bulkmerge.llm.near_duplicates import without_near_duplicates
from bulkmerge.llm.quality import good_documents
from bulkmerge.llm.storage import read_table, with_small_batches, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return good_documents(with_small_batches(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
