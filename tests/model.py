"""A small sequential model of the import rules, used only to check the Spark jobs.

It reads rows collected from the test tables and applies imports and edits
one entry at a time, in plain Python, straight from the rules: no batching
tricks, no partitioning, no fixpoint.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STATUSES = ("unpublished", "published", "archived")
TRUE_WORDS = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
FALSE_WORDS = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}
RULES = {1: "Title cannot be blank", 2: "Description cannot be blank", 3: "Rating cannot be blank",
         4: "Rating must be between 1 and 5"}
UUID = re.compile(r"^\{?[0-9a-f]{8}(-?)[0-9a-f]{4}\1[0-9a-f]{4}\1[0-9a-f]{4}\1[0-9a-f]{12}\}?$")
WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _no_constant(name):
    raise ValueError(name)


def parse(text):
    """(ok, value) under strict JSON; numbers keep their decimal value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_float=Decimal, parse_int=int, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def verdict(body):
    ok, v = parse(body)
    if not ok:
        return "invalid_json"
    return "accepted" if isinstance(v, list) else "not_array"


def _num_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def type_entry(el, is_obj=True):
    """Typed fields and type_error of one element."""
    out = dict(id=None, title=None, description=None, rating=None, published=None, subscriber_emails=None)
    if not isinstance(el, dict):
        return out, True
    err = False
    for key in out:
        if key not in el or el[key] is None:
            continue
        v = el[key]
        val = None
        if key == "id":
            if isinstance(v, str):
                low = v.lower()
                if UUID.match(low) and low.startswith("{") == low.endswith("}"):
                    h = re.sub(r"[{}-]", "", low)
                    val = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
        elif key in ("title", "description"):
            if isinstance(v, str):
                val = v
            elif isinstance(v, (bool, int, Decimal)):
                val = _num_text(v)
        elif key == "rating":
            if isinstance(v, (int, Decimal, str)) and not isinstance(v, bool):
                try:
                    d = Decimal(v.strip() if isinstance(v, str) else v)
                    if d.is_finite():
                        r = d.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
                        if abs(r) < 10:
                            val = r
                except InvalidOperation:
                    pass
        elif key == "published":
            if isinstance(v, bool):
                val = v
            elif isinstance(v, (str, int, Decimal)):
                w = _num_text(v).strip(" \t\r\n").lower()
                val = True if w in TRUE_WORDS else (False if w in FALSE_WORDS else None)
        elif key == "subscriber_emails":
            if isinstance(v, list) and all(isinstance(x, str) for x in v):
                val = list(v)
        if val is None:
            err = True
        out[key] = val
    return out, err


def blank(s):
    return s is None or s.strip(WS) == ""


def in_range(r):
    return r is not None and Decimal(1) <= r <= Decimal(5)


def valid_new(e):
    return e["title"] is not None and e["description"] is not None and in_range(e["rating"])


def valid(e, exists):
    if exists:
        return e["rating"] is None or in_range(e["rating"])
    return valid_new(e)


def next_status(s, p):
    if p is None:
        return s
    if p:
        return "published"
    return "archived" if s == "published" else "unpublished"


FIELDS = ("title", "description", "rating", "publishing_status", "subscriber_emails")


def patched(row, e, status):
    new = dict(row)
    for k in ("title", "description", "rating", "subscriber_emails"):
        if e[k] is not None:
            new[k] = e[k]
    new["publishing_status"] = status
    return new


def differs(a, b):
    return any(a[k] != b[k] for k in FIELDS)


def errors_for(e, exists, idx):
    out = []
    if not exists:
        if e["title"] is None:
            out.append(1)
        if e["description"] is None:
            out.append(2)
        if e["rating"] is None:
            out.append(3)
    if e["rating"] is not None and not in_range(e["rating"]):
        out.append(4)
    return [(r, f"Error with entry #{idx}: {RULES[r]}") for r in out]


class Catalogue:
    def __init__(self, films):
        self.rows = {f["id"]: dict(f) for f in films}
        self.outcomes = {}  # (app, batch, entry_index) -> action
        self.messages = {}  # app -> [(batch, idx, rule, msg)]
        self.changes = []   # (app, batch, id, action, row copy)
        self.fatal_apps = set()
        self.quarantine = {}  # (app, idx) -> reason

    def apply_import(self, app, t, batches, stop_on_fatal=True):
        """batches: list of (batch_index, [(entry_index, fields, type_error)]) in order."""
        self.messages.setdefault(app, [])
        stopped = False
        for b, entries in batches:
            if stopped:
                for idx, e, te in entries:
                    self.outcomes[(app, b, idx)] = "skipped"
                continue
            new_valid = {}
            for idx, e, te in entries:
                if not te and e["id"] is not None and e["id"] not in self.rows and valid_new(e):
                    new_valid.setdefault(e["id"], []).append(idx)
            fatal = set()
            reasons = {}
            for idx, e, te in entries:
                if te:
                    fatal.add(idx); reasons[idx] = "type_error"
                elif e["id"] is None and valid_new(e):
                    fatal.add(idx); reasons[idx] = "missing_id"
                elif e["id"] is not None and len(new_valid.get(e["id"], [])) >= 2 and idx in new_valid[e["id"]]:
                    fatal.add(idx); reasons[idx] = "repeated_new_id"
            if fatal and stop_on_fatal:
                for idx, e, te in entries:
                    self.outcomes[(app, b, idx)] = "fatal" if idx in fatal else "skipped"
                self.fatal_apps.add(app)
                stopped = True
                continue
            before = {k: v for k, v in self.rows.items()}
            winners = {}
            for idx, e, te in entries:
                if idx in fatal:
                    self.outcomes[(app, b, idx)] = "fatal"
                    self.quarantine[(app, idx)] = reasons[idx]
                    continue
                exists = e["id"] is not None and e["id"] in before
                if not valid(e, exists):
                    self.outcomes[(app, b, idx)] = "reject"
                    for r, m in errors_for(e, exists, idx):
                        self.messages[app].append((b, idx, r, m))
                    continue
                if not exists:
                    self.outcomes[(app, b, idx)] = "insert"
                    row = dict(id=e["id"], title=e["title"], description=e["description"], rating=e["rating"],
                               publishing_status="published" if e["published"] else "unpublished",
                               subscriber_emails=e["subscriber_emails"], created_at=t, updated_at=t)
                    self.rows[e["id"]] = row
                    self.changes.append((app, b, e["id"], "insert", dict(row)))
                    continue
                old = before[e["id"]]
                new = patched(old, e, next_status(old["publishing_status"], e["published"]))
                if differs(old, new):
                    self.outcomes[(app, b, idx)] = "changed"
                    cur = winners.get(e["id"])
                    if cur is None or idx > cur[0]:
                        winners[e["id"]] = (idx, new)
                else:
                    self.outcomes[(app, b, idx)] = "unchanged"
            for fid, (idx, new) in winners.items():
                new["updated_at"] = t
                self.rows[fid] = new
                self.changes.append((app, b, fid, "update", dict(new)))
            for idx, e, te in entries:
                if self.outcomes.get((app, b, idx)) == "changed":
                    self.outcomes[(app, b, idx)] = "update" if winners[e["id"]][0] == idx else "superseded"

    def apply_edit(self, edit):
        fid, t = edit["film_id"], edit["edited_at"]
        old = self.rows.get(fid)
        if old is None:
            row = dict(id=fid, title=edit["title"], description=edit["description"], rating=edit["rating"],
                       publishing_status="published" if edit["published"] else "unpublished",
                       subscriber_emails=edit["subscriber_emails"], created_at=t, updated_at=t)
        else:
            row = patched(old, edit, "published" if edit["published"] else old["publishing_status"])
        bad = (blank(row["title"]) or blank(row["description"]) or not in_range(row["rating"])
               or row["publishing_status"] not in STATUSES)
        if bad:
            return "refused"
        if old is None:
            self.rows[fid] = row
            return "created"
        if differs(old, row):
            row["updated_at"] = t
            self.rows[fid] = row
            return "edited"
        return "unchanged"


def payload_batches(body, size=10000, overlap=False):
    ok, arr = parse(body)
    typed = [(i + 1, *type_entry(el)) for i, el in enumerate(arr)]
    return to_batches(typed, size, overlap)


def to_batches(typed, size, overlap=False):
    batches = {}
    for idx, e, te in typed:
        b = (idx - 1) // size
        batches.setdefault(b, []).append((idx, e, te))
        if overlap and (idx - 1) % size == 0 and b >= 1:
            batches.setdefault(b - 1, []).append((idx, e, te))
    return [(b, sorted(batches[b], key=lambda x: x[0])) for b in sorted(batches)]
