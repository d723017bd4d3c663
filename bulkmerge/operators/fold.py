"""Ordered per-film application of import batches and direct edits.

Each film's history is a sequence of events: batches of import entries and
single direct edits, in (time, kind, sequence, application, batch) order.
Every event is judged against the film as it stood after the previous
event, which makes the update inherently sequential per film.  Spark
hash-partitions the events by film id and sorts each partition by
(id, event order, entry_index); `fold_events` then streams through the sorted
Arrow batches keeping only the current film's state and the entries of one
batch, so no film's history is ever collected in memory.

Validation flags (valid-as-new, rating in range, blank title/description)
are computed by Spark before the fold; the fold only compares values and
threads the state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.text import is_blank_text
from bulkmerge.spec import RATING_MAX, RATING_MIN, STATUSES

#: Events of one film in the order in which they apply; entries of one batch are equal in all of these.
EVENT_ORDER = ["app_t", "kind", "app_seq", "app_id", "batch_index"]

FOLD_INPUT_COLUMNS = [
    "rec", "id", "app_t", "kind", "app_seq", "app_id", "import_id", "batch_index", "entry_index",
    "quarantine", "title", "description", "rating", "published", "publishing_status",
    "subscriber_emails", "created_at", "updated_at", "vn", "rok", "tb", "db",
]

FOLD_OUTPUT_DDL = (
    "out string, id string, app_id string, import_id string, kind int, app_seq bigint, "
    "app_t timestamp_ntz, batch_index bigint, entry_index bigint, action string, reason string, "
    "pre_exists boolean, has_title boolean, has_description boolean, entry_rating decimal(2,1), "
    "title string, description string, rating decimal(2,1), publishing_status string, "
    "subscriber_emails array<string>, created_at timestamp_ntz, updated_at timestamp_ntz"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("out", pa.string()), ("id", pa.string()), ("app_id", pa.string()), ("import_id", pa.string()),
        ("kind", pa.int32()), ("app_seq", pa.int64()), ("app_t", pa.timestamp("us")),
        ("batch_index", pa.int64()), ("entry_index", pa.int64()), ("action", pa.string()),
        ("reason", pa.string()), ("pre_exists", pa.bool_()), ("has_title", pa.bool_()),
        ("has_description", pa.bool_()), ("entry_rating", pa.decimal128(2, 1)), ("title", pa.string()),
        ("description", pa.string()), ("rating", pa.decimal128(2, 1)), ("publishing_status", pa.string()),
        ("subscriber_emails", pa.list_(pa.string())), ("created_at", pa.timestamp("us")),
        ("updated_at", pa.timestamp("us")),
    ]
)
_STATE_FIELDS = ("title", "description", "rating", "publishing_status", "subscriber_emails")


_ENTRY_FIELDS = itemgetter("app_id", "import_id", "kind", "app_seq", "app_t", "batch_index", "entry_index")
_STORED_FIELDS = itemgetter(*_STATE_FIELDS, "created_at", "updated_at")
_NO_ENTRY, _NO_STATE = (None,) * 7, (None,) * 7


class _Output:
    """Rows of FOLD_OUTPUT_DDL, kept as tuples and turned into columns all at once."""

    def __init__(self):
        self.rows = []

    def __len__(self):
        return len(self.rows)

    def _row(self, out, e, action, reason, pre, post):
        self.rows.append((
            out, e["id"], *_ENTRY_FIELDS(e), action, reason, pre,
            e["title"] is not None, e["description"] is not None, e["rating"],
            *(_STORED_FIELDS(post) if post else _NO_STATE),
        ))

    def entry(self, e, action, pre, post=None, reason=None):
        self._row("E", e, action, reason, pre, post)

    def asked(self, e, state):
        self._row("S", e, None, None, None, state)

    def final(self, fid, state):
        self.rows.append(("F", fid, *_NO_ENTRY, None, None, None, None, None, None, *_STORED_FIELDS(state)))

    def flush(self) -> pa.RecordBatch:
        arrays = [pa.array(column, type=f.type) for f, column in zip(_ARROW_SCHEMA, zip(*self.rows))]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def _differs(a, b) -> bool:
    return any(a[k] != b[k] for k in _STATE_FIELDS)


def _next_status(status, flag):
    if flag is None:
        return status
    if flag:
        return "published"
    return "archived" if status == "published" else "unpublished"


def _patched(state, e, status):
    row = dict(state)
    for k in ("title", "description", "rating", "subscriber_emails"):
        if e[k] is not None:
            row[k] = e[k]
    if e["title"] is not None:
        row["tb"] = e["tb"]
    if e["description"] is not None:
        row["db"] = e["db"]
    row["publishing_status"] = status
    return row


def _apply_batch(state, group, out):
    if state is None:
        valid = [e for e in group if e["vn"]]
        if len(valid) == 1:
            w = valid[0]
            t = w["app_t"]
            state = {
                "title": w["title"], "description": w["description"], "rating": w["rating"],
                "publishing_status": "published" if w["published"] else "unpublished",
                "subscriber_emails": w["subscriber_emails"], "created_at": t, "updated_at": t,
                "tb": w["tb"], "db": w["db"],
            }
            for e in group:
                if e is w:
                    out.entry(e, "insert", False, state)
                else:
                    out.entry(e, "reject", False)
        else:
            for e in group:
                if e["vn"]:
                    out.entry(e, "fatal", False, reason="repeated_new_id")
                else:
                    out.entry(e, "reject", False)
        return state
    judged = []
    winner = None
    for e in group:
        if not e["rok"]:
            judged.append((e, None, False))
            continue
        row = _patched(state, e, _next_status(state["publishing_status"], e["published"]))
        changed = _differs(state, row)
        judged.append((e, row, changed))
        if changed and (winner is None or e["entry_index"] > winner[0]["entry_index"]):
            winner = (e, row)
    new_state = state
    if winner is not None:
        new_state = winner[1]
        new_state["updated_at"] = winner[0]["app_t"]
    for e, row, changed in judged:
        if row is None:
            out.entry(e, "reject", True)
        elif winner is not None and e is winner[0]:
            out.entry(e, "update", True, new_state)
        else:
            out.entry(e, "superseded" if changed else "unchanged", True)
    return new_state


def _breaks_record_rules(row) -> bool:
    r = row["rating"]
    return (
        row["title"] is None or bool(row["tb"])
        or row["description"] is None or bool(row["db"])
        or r is None or not (RATING_MIN <= r <= RATING_MAX)
        or row["publishing_status"] not in STATUSES
    )


def _apply_edit(state, e, out):
    t = e["app_t"]
    if state is None:
        row = {
            "title": e["title"], "description": e["description"], "rating": e["rating"],
            "publishing_status": "published" if e["published"] else "unpublished",
            "subscriber_emails": e["subscriber_emails"], "created_at": t, "updated_at": t,
            "tb": e["tb"], "db": e["db"],
        }
    else:
        status = "published" if e["published"] else state["publishing_status"]
        row = _patched(state, e, status)
    if _breaks_record_rules(row):
        out.entry(e, "refused", state is not None, row)
        return state
    if state is None:
        out.entry(e, "created", False, row)
        return row
    if _differs(state, row):
        row["updated_at"] = t
        out.entry(e, "edited", True, row)
        return row
    out.entry(e, "unchanged", True)
    return state


def _apply_group(state, group, out):
    if group[0]["kind"] == 2:
        for e in group:
            state = _apply_edit(state, e, out)
        return state
    return _apply_batch(state, group, out)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time: as Python objects they take many times their size in a batch."""
    for rb in batches:
        for start in range(0, rb.num_rows, rows):
            yield rb.slice(start, rows)


def _python_values(column: pa.Array) -> list:
    """The column's values; times stay microseconds, as they are only compared and passed on.

    Converted as a whole, a column takes a fraction of the time that `to_pylist` needs value by value.
    """
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    if pa.types.is_list(column.type):
        ends = column.offsets.to_numpy().tolist()
        items = _python_values(column.values.slice(ends[0], ends[-1] - ends[0]))
        values = [items[start - ends[0] : end - ends[0]] for start, end in zip(ends, ends[1:])]
    elif column.null_count and pa.types.is_integer(column.type):  # beside nulls, numpy would make them floats
        values = column.fill_null(0).to_numpy().tolist()
    else:
        return column.to_numpy(zero_copy_only=False).tolist()
    given = column.is_valid().to_numpy(zero_copy_only=False).tolist()
    return [value if known else None for value, known in zip(values, given)]


def fold_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: fold the sorted events of each film of one partition.

    Where rows have a column `part`, each part of a film starts anew from its own stored row. A row with rec -1
    asks for the film's state at its place.
    """
    out = _Output()
    cur_id = cur_part = None
    state = None
    group = []
    gkey = None
    for rb in _slices(batches):
        names = rb.schema.names
        for values in zip(*map(_python_values, rb.columns)):
            row = dict(zip(names, values))
            fid, part = row["id"], row.get("part")
            if fid != cur_id or part != cur_part:
                if group:
                    state = _apply_group(state, group, out)
                    group = []
                if state is not None:
                    out.final(cur_id, state)
                cur_id, cur_part, state, gkey = fid, part, None, None
            if row["rec"] == 0:
                state = {k: row[k] for k in _STATE_FIELDS + ("created_at", "updated_at", "tb", "db")}
                continue
            if row["rec"] < 0:
                if group:
                    state = _apply_group(state, group, out)
                    group = []
                if state is not None:
                    out.asked(row, state)
                continue
            key = (row["app_t"], row["kind"], row["app_seq"], row["app_id"], row["batch_index"])
            if group and key != gkey:
                state = _apply_group(state, group, out)
                group = []
            gkey = key
            group.append(row)
        if len(out) >= 4096:
            yield out.flush()
    if group:
        state = _apply_group(state, group, out)
    if state is not None:
        out.final(cur_id, state)
    if len(out):
        yield out.flush()


def stored_rows(films: DataFrame, *more: Column) -> DataFrame:
    """Catalogue rows in the form of FOLD_INPUT_COLUMNS (rec 0), followed by `more` columns."""
    null = {
        "app_t": "timestamp_ntz", "kind": "int", "app_seq": "bigint", "app_id": "string", "import_id": "string",
        "batch_index": "bigint", "entry_index": "bigint", "quarantine": "boolean", "published": "boolean",
        "vn": "boolean", "rok": "boolean",
    }
    known = {
        "rec": F.lit(0),
        "tb": F.coalesce(is_blank_text(F.col("title")), F.lit(False)),
        "db": F.coalesce(is_blank_text(F.col("description")), F.lit(False)),
    } | {name: F.lit(None).cast(kind) for name, kind in null.items()}
    return films.select(*[known.get(name, F.col(name)).alias(name) for name in FOLD_INPUT_COLUMNS], *more)


def run_fold(events: DataFrame, film_rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Shuffle events and stored rows by film id, sort, and fold each film in order.

    `events` and `film_rows` are brought to FOLD_INPUT_COLUMNS (rec 1 and 0).
    Returns rows of FOLD_OUTPUT_DDL: out = 'E' per event entry, 'F' per film
    with its final state.
    """
    # Ship this module's code with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    both = film_rows.select(*FOLD_INPUT_COLUMNS).unionByName(events.select(*FOLD_INPUT_COLUMNS))
    parts = [num_partitions] if num_partitions else []
    ordered = both.repartition(*parts, "id").sortWithinPartitions(
        "id", "rec", *EVENT_ORDER, "entry_index"
    )
    return ordered.mapInArrow(fold_events, FOLD_OUTPUT_DDL)
