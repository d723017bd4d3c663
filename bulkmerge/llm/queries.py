"""The operators over a folder of tables: documents, labels, benchmark and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.session import new_dir

from .archives import read_archives, write_archives
from .contamination import benchmark_passages
from .dialogues import perspectives
from .divergence import source_divergence as find_source_divergence
from .exact_duplicates import exact_duplicates as find_exact_duplicates
from .language import identify_language
from .mixing import mix
from .near_duplicates import near_duplicates as find_near_duplicates
from .private_data import find_private_data
from .quality import score_quality
from .sampling import fold
from .secrets import find_secrets
from .storage import read_table
from .toxicity import learn_toxicity, score_toxicity
from .whitening import whitened_embeddings


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is worth keeping."""
    return score_quality(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return perspectives(read_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, folder, "documents"))


def _with_fold(results: DataFrame, folds: int, held_out: int) -> DataFrame:
    """The results with a flag for documents whose labels were set aside."""
    columns = [c for c in results.columns if c != "doc_id"]
    return results.select("doc_id", (fold(folds) == held_out).alias("held_out"), *columns)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs.join(labels.filter(fold(5) != 0), "doc_id"))
    return _with_fold(score_toxicity(docs, model), 5, 0)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the language tags."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return _with_fold(identify_language(docs, docs.filter(fold(3) != 1)), 3, 1)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of every group of equal texts."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the words that would disclose it."""
    return find_private_data(read_table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    path = new_dir(spark, "page_archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("payload", "url")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How differently the sources of a language use its words, and the words that set each apart."""
    return find_source_divergence(read_table(spark, folder, "documents"))


def whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the main directions, with unit variance.

    `deviation` is null where it exceeds a long; `exact_deviation` has it in full.
    """
    whitened = whitened_embeddings(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("exact_deviation", F.col("deviation")).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )
