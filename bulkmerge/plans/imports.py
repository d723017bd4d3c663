"""Import jobs over the catalogue tables: payload imports, line imports, replays, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkmerge.operators.batches import assign_batches, assign_overlapping_batches
from bulkmerge.operators.coerce import ENTRY_FIELDS, coerce_fields
from bulkmerge.plans.engine import (
    ImportResult, apply_events, edit_events, line_events, payload_events, run_events,
)
from bulkmerge.session import configure
from bulkmerge.sources.lines import distinct_lines, line_elements, line_import_times
from bulkmerge.sources.payloads import explode_elements
from bulkmerge.sources.tables import read_table
from bulkmerge.spec import BATCH_SIZE


def typed_payload_entries(payloads: DataFrame, fields: tuple[str, ...] = tuple(ENTRY_FIELDS)) -> DataFrame:
    """Typed entries of accepted bodies: import_id, received_at, entry_index, fields, type_error.

    One task parses and explodes each body; the elements are then spread by
    (import_id, entry_index) so that typing a very large body is shared by
    all tasks.
    """
    elements = explode_elements(payloads)
    return coerce_fields(elements.repartition("import_id", "entry_index"), fields=fields)


def typed_line_entries(entry_lines: DataFrame, fields: tuple[str, ...] = tuple(ENTRY_FIELDS)) -> DataFrame:
    """Typed entries of distinct JSON lines: import_id, entry_index, landed_at, fields, type_error."""
    lines = distinct_lines(entry_lines)
    return coerce_fields(line_elements(lines).drop("element"), fields=fields)


def payload_import(films: DataFrame, payloads: DataFrame, size: int = BATCH_SIZE, overlap: bool = False,
                   relational_singles: bool = False) -> ImportResult:
    """Apply accepted bodies in (received_at, import_id) order, batch after batch."""
    entries = typed_payload_entries(payloads)
    batched = assign_overlapping_batches(entries, size) if overlap else assign_batches(entries, size)
    return apply_events(films, payload_events(batched), relational_singles=relational_singles)


def line_import(films: DataFrame, entry_lines: DataFrame, size: int = BATCH_SIZE) -> ImportResult:
    """Apply line imports in (greatest landed_at, import_id) order, quarantining fatal entries."""
    typed = typed_line_entries(entry_lines)
    times = line_import_times(entry_lines)
    batched = assign_batches(typed.join(times, "import_id"), size)
    return apply_events(films, line_events(batched))


def edit_import(films: DataFrame, film_edits: DataFrame, relational_singles: bool = False) -> ImportResult:
    """Apply distinct direct edits per film in (edited_at, edit_id) order."""
    return apply_events(films, edit_events(film_edits.dropDuplicates(["edit_id"])),
                        relational_singles=relational_singles)


def replay_import(films: DataFrame, payloads: DataFrame, import_runs: DataFrame) -> ImportResult:
    """Re-apply every finished run of an accepted body with its own batch size and start time."""
    entries = typed_payload_entries(payloads)
    runs = import_runs.filter(F.col("outcome") == "finished").select("run_id", "import_id", "started_at", "batch_size")
    per_run = entries.drop("received_at").join(runs, "import_id")
    batched = assign_batches(per_run, F.col("batch_size"))
    return apply_events(films, run_events(batched))


def timeline_import(
    films: DataFrame, payloads: DataFrame, entry_lines: DataFrame, film_edits: DataFrame
) -> ImportResult:
    """Payload imports, line imports and direct edits interleaved in time order."""
    p = payload_events(assign_batches(typed_payload_entries(payloads), BATCH_SIZE))
    typed = typed_line_entries(entry_lines)
    times = line_import_times(entry_lines)
    lines = line_events(assign_batches(typed.join(times, "import_id"), BATCH_SIZE))
    edits = edit_events(film_edits.dropDuplicates(["edit_id"]))
    return apply_events(films, p.unionByName(lines).unionByName(edits))


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, base_dir, n) for n in names]


def typed_import(films: DataFrame, entries: DataFrame, size: int = BATCH_SIZE,
                 relational_singles: bool = False) -> ImportResult:
    """Apply already typed entries (import_id, received_at, entry_index, fields, type_error).

    Pass `relational_singles=True` when entries name mostly distinct films.
    """
    return apply_events(films, payload_events(assign_batches(entries, size)), relational_singles=relational_singles)
