"""Small input builders for tests; all ids, titles and addresses are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from bulkmerge.spec import FILM_SCHEMA, PAYLOAD_SCHEMA

T0 = datetime(2026, 10, 1, 12, 0, 0)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def film(n, title="A film title", description="A film description", rating="2.5", status="published",
         emails=("test@example.com",), at=datetime(2020, 1, 1)):
    return (uid(n), title, description, Decimal(rating) if rating is not None else None, status,
            list(emails) if emails is not None else None, at, at)


def films_df(spark, rows):
    return spark.createDataFrame(rows, FILM_SCHEMA)


def entry(n=None, **fields):
    d = {}
    if n is not None:
        d["id"] = uid(n) if isinstance(n, int) else n
    d.update(fields)
    return d


def full_entry(n, **fields):
    base = {"title": "A film title", "description": "A film description", "rating": 2.5}
    base.update(fields)
    return entry(n, **base)


def payloads_df(spark, bodies):
    """bodies: list of (import_id, minutes after T0, body text or list of entries)."""
    from datetime import timedelta

    rows = []
    for imp, minutes, body in bodies:
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((imp, T0 + timedelta(minutes=minutes), text))
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}
