"""Films with very many events, applied by many tasks at once.

The ordered merge of `operators.fold` walks through a film's events one by one, so a film that holds a
large share of all entries would keep one task busy long after the others are done. Here such a history is
cut into parts of consecutive events, in three steps:

1. every part drops the entries that cannot influence the film's state after the part (`deciding_entries`),
2. one task per film applies the few that are left and notes the state in which each part begins,
3. every part applies all of its entries from there, which gives each of them its outcome.

Steps 2 and 3 both run `fold_events`, so the import rules themselves are not repeated here.

What step 1 keeps does not grow with the number of entries:

* Of one batch, the last entry that changes the film wins. An entry can win only where the film already has
  all values that later entries give. So entries that add no value to those are dropped, and so is everything
  before the first contradiction: at most six entries remain, and two that could create the film.
* Of successive batches with one entry each, every field keeps its last value, and the entries that last
  changed it.

Direct edits are all kept, as rules on the whole record can refuse them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkmerge.operators.fold import EVENT_ORDER, FOLD_INPUT_COLUMNS, FOLD_OUTPUT_DDL, fold_events, stored_rows
from bulkmerge.session import work_dir

#: Films with more events than this are split, into parts of about as many events.
HOT_EVENTS = 500_000
#: Film ids that are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 100_000

_VALUES = ("title", "description", "rating", "subscriber_emails")
_EDIT = 2
#: Successive single entries held before those without influence are dropped.
_HELD = 256


def _deciding_in_batch(group: list[dict]) -> list[dict]:
    """The entries of one batch that decide the film's next state, whatever its present one."""
    creating = [e for e in group if e["vn"]][:2]
    keep = {e["entry_index"]: e for e in creating}
    present: dict = {}  # what the film must hold for all later entries to change nothing
    for e in sorted(group, key=lambda e: e["entry_index"], reverse=True):
        if not e["rok"]:
            continue
        given = {k: e[k] for k in _VALUES if e[k] is not None}
        if e["published"] is not None:
            given["publishing_status"] = "published" if e["published"] else "unpublished"
        if all(k in present and present[k] == v for k, v in given.items()):
            continue
        keep[e["entry_index"]] = e
        if any(k in present and present[k] != v for k, v in given.items()):
            break
        present |= given
    return [keep[i] for i in sorted(keep)]


def _last_change(run: list[dict], field: str) -> set[int]:
    """Positions of the entry that last changed `field`, and of the one before it that gave another value."""
    kept: set[int] = set()
    for i in range(len(run) - 1, -1, -1):
        value = run[i][field]
        if value is None:
            continue
        if kept and value != run[min(kept)][field]:
            return kept | {i}
        kept = {i}
    return kept


def _last_status_change(run: list[dict]) -> set[int]:
    """The same for the status: the first `false` after `true` archives a film, the second unpublishes it."""
    flags = [i for i, e in enumerate(run) if e["published"] is not None]
    if not flags or run[flags[-1]]["published"]:
        return _last_change(run, "published")
    last_true = max((n for n, i in enumerate(flags) if run[i]["published"]), default=None)
    return set(flags[:2] if last_true is None else flags[last_true : last_true + 3])


def _deciding_in_run(run: list[dict]) -> list[dict]:
    """The entries of successive one-entry batches that decide the state after them, and its time."""

    def changes(part: list[dict]) -> set[int]:
        return _last_status_change(part).union(*(_last_change(part, k) for k in _VALUES))

    keep = changes(run)
    first = next((i for i, e in enumerate(run) if e["vn"]), None)
    if first is not None:  # where the film does not exist yet, its history starts here
        keep |= {first} | {first + 1 + i for i in changes(run[first + 1 :])}
    return [run[i] for i in sorted(keep)]


def deciding(groups: Iterator[list[dict]]) -> Iterator[dict]:
    """The events that decide a film's state after all `groups` (batches or edits) in their order."""
    run: list[dict] = []
    for group in groups:
        edit = group[0]["kind"] == _EDIT
        kept = group if edit else _deciding_in_batch(group)
        if len(kept) == 1 and not edit:
            run += kept
            if len(run) > _HELD:
                run = _deciding_in_run(run)
        elif kept:
            yield from _deciding_in_run(run)
            run = []
            yield from kept
    yield from _deciding_in_run(run)


def deciding_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: `deciding` for each film of a sorted part."""
    schema = None

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            yield from batch.to_pylist()

    kept: list[dict] = []
    for _, events in groupby(rows(), key=lambda e: e["id"]):
        groups = (list(g) for _, g in groupby(events, key=lambda e: [e[k] for k in EVENT_ORDER]))
        for event in deciding(groups):
            kept.append(event)
            if len(kept) == 4096:
                yield pa.RecordBatch.from_pylist(kept, schema=schema)
                kept = []
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema=schema)


def hot_films(events: DataFrame, hot_events: int = HOT_EVENTS) -> DataFrame | None:
    """The ids with more than `hot_events` events; None where there are too few events for any."""
    most = events.count() // hot_events
    if not most:
        return None
    ids = events.filter("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("n")).filter(F.col("n") > hot_events)
    ids = ids.select("id").persist(StorageLevel.MEMORY_AND_DISK)
    if ids.isEmpty():
        ids.unpersist()
        return None
    return F.broadcast(ids) if most <= BROADCAST_IDS else ids


def _scanned(rows: DataFrame) -> DataFrame:
    """Sort rows that are already placed by film, and apply them."""
    return rows.sortWithinPartitions("id", "part", "rec", *EVENT_ORDER, "entry_index")


def fold_hot_films(events: DataFrame, films: DataFrame, part_events: int = HOT_EVENTS) -> tuple[DataFrame, DataFrame]:
    """What `run_fold` returns for `events` and the stored `films` they name, and the table cached for it."""
    for module in (sys.modules[__name__], sys.modules[fold_events.__module__]):
        cloudpickle.register_pickle_by_value(module)
    work_dir(events.sparkSession)
    events = events.select(*FOLD_INPUT_COLUMNS)
    parts = events.count() // part_events + 1
    # The borders of the parts come from a sample, so they are written down before anything relies on them.
    # One batch's entries for a film are equal in all these columns and stay together.
    placed = (
        events.repartitionByRange(parts, "id", *EVENT_ORDER)
        .sortWithinPartitions("id", *EVENT_ORDER, "entry_index")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    few = placed.mapInArrow(deciding_entries, placed.schema)
    # A row with rec -1 asks for the film's state at that place; its entry_index names the part.
    asked = placed.select("id", "part").distinct().select(
        F.lit(-1).alias("rec"), "id", F.col("part").cast("bigint").alias("entry_index"), "part"
    )
    stored = stored_rows(films).withColumn("part", F.lit(-1))
    in_order = stored.unionByName(few).unionByName(asked, allowMissingColumns=True).repartition("id")
    states = _scanned(in_order).select(*FOLD_INPUT_COLUMNS).mapInArrow(fold_events, FOLD_OUTPUT_DDL)
    states = states.filter("out <> 'E'").persist(StorageLevel.MEMORY_AND_DISK)
    begins = states.filter("out = 'S'")
    begins = stored_rows(begins, F.col("entry_index").cast("int").alias("part"))
    outcomes = _scanned(placed.unionByName(begins).repartitionById(parts, "part")).mapInArrow(fold_events, FOLD_OUTPUT_DDL)
    return outcomes.filter("out = 'E'").unionByName(states.filter("out = 'F'")), states
