"""Findings as (kind, start, end) spans in characters, and the digests reports carry of them."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    """kind:start:end of every span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256(text: str) -> str:
    """Lowercase hex SHA-256 of the text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()
