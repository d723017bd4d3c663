"""Landed request bodies: shape check, staging, entry counting and expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.json import json_type, with_elements
from bulkmerge.spec import INVALID_JSON_MESSAGE

#: Text fields of an entry, where a number counts as its JSON text.
TEXT_FIELDS = ("title", "description")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per import_id; repeated deliveries are identical rows and count once."""
    return payloads.dropDuplicates(["import_id"])


def with_verdict(payloads: DataFrame, for_typing: bool = False) -> DataFrame:
    """Add each body's shape `verdict` and the `elements` (Variants) of accepted ones.

    With `for_typing`, numbers given as title or description are read as strings, as typing needs them.
    A frame that already carries a verdict is returned as it is, so callers
    can check once, persist, and share the result.
    """
    if "verdict" in payloads.columns:
        return payloads
    return with_elements(payloads, "body", TEXT_FIELDS if for_typing else ())


def checked_payloads(payloads: DataFrame, for_typing: bool = False) -> DataFrame:
    """Distinct bodies with their elements and verdict."""
    if "verdict" in payloads.columns:
        return payloads
    return with_verdict(distinct_payloads(payloads), for_typing)


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each distinct body: accepted JSON array, valid non-array, or invalid JSON."""
    checked = with_verdict(payloads).select("import_id", "verdict").dropDuplicates(["import_id"])
    return checked.select(
        "import_id",
        "verdict",
        F.when(F.col("verdict") == "invalid_json", F.lit(INVALID_JSON_MESSAGE)).alias("message"),
    )


def accepted_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct accepted imports with their elements: import_id, received_at, body, elements."""
    checked = checked_payloads(payloads)
    return checked.filter(F.col("verdict") == "accepted").select("import_id", "received_at", "body", "elements")


def count_entries(payloads: DataFrame) -> DataFrame:
    """Number of top-level elements of each accepted body; only the numbers are shuffled."""
    counted = with_verdict(payloads).select(
        "import_id", "verdict", F.json_array_length("body").cast("int").alias("entry_count")
    )
    distinct = counted.dropDuplicates(["import_id"])
    return distinct.filter(F.col("verdict") == "accepted").select("import_id", "entry_count")


def explode_elements(payloads: DataFrame, for_typing: bool = True) -> DataFrame:
    """One row per top-level element of each accepted body: import_id, received_at, entry_index, value.

    Takes raw or checked payloads.  Refused bodies have no elements and explode
    to a row without a position.  It is dropped afterwards: a filter before the
    explosion, which Spark adds to a plain `posexplode` too, would repeat the parse.
    The position comes from the array itself, so numbering never depends on
    partitioning.  The body is dropped before exploding.
    """
    checked = payloads if "elements" in payloads.columns else checked_payloads(payloads, for_typing)
    exploded = checked.select("import_id", "received_at", F.posexplode_outer("elements").alias("pos", "value"))
    return exploded.filter(F.col("pos").isNotNull()).select("import_id", "received_at", (F.col("pos") + 1).cast("bigint").alias("entry_index"), "value")


def explode_entries(payloads: DataFrame) -> DataFrame:
    """Elements as JSON text with their JSON type."""
    return explode_elements(payloads, for_typing=False).select(
        "import_id",
        "entry_index",
        json_type(F.col("value")).alias("element_type"),
        F.to_json(F.col("value")).alias("element"),
    )


def stage_ledger(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows for accepted bodies, and the refusal report for the others."""
    checked = checked_payloads(payloads)
    ledger = checked.filter(F.col("verdict") == "accepted").select(
        F.col("import_id").alias("id"),
        F.col("body").alias("entries"),
        F.array().cast("array<string>").alias("entry_errors"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.json_array_length("body").cast("int").alias("entry_count"),
    )
    refused = checked.filter(F.col("verdict") != "accepted").select(
        "import_id",
        "received_at",
        "verdict",
        F.when(F.col("verdict") == "invalid_json", F.lit(INVALID_JSON_MESSAGE)).alias("message"),
    )
    return ledger, refused
