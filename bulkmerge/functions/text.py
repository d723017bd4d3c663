"""Text rules shared by validation, notifications and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (tab, newline, no-break and ideographic space included).
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def is_blank(text: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return text.isNull() | text.rlike(_BLANK)


def is_blank_text(text: Column) -> Column:
    """True for empty or white-space-only text; NULL stays NULL."""
    return text.rlike(_BLANK)


def normalise_email(email: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case; blank gives NULL."""
    trimmed = F.lower(F.regexp_replace(email, _EDGE_SPACE, ""))
    return F.when(trimmed != "", trimmed)


def html_escape(text: Column) -> Column:
    """Escape & < > " ' for HTML, ampersand first so nothing is escaped twice."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def uuid_layout(hex32: Column) -> Column:
    """Lay out 32 hex digits as 8-4-4-4-12."""
    return F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def hashed_uuid(*parts: Column) -> Column:
    """A stable uuid-shaped id derived from the given parts (MD5 of their joined text)."""
    joined = F.concat_ws("\u001f", *[p.cast("string") for p in parts])
    return uuid_layout(F.md5(joined))


# 32 hex digits, either unhyphenated or hyphenated 8-4-4-4-12, optionally in braces.
_UUID_TEXT = r"^\{?[0-9a-f]{8}(-?)[0-9a-f]{4}\1[0-9a-f]{4}\1[0-9a-f]{4}\1[0-9a-f]{12}\}?\z"


def canonical_uuid(text: Column) -> Column:
    """Lower-case hyphenated uuid for an accepted spelling, else NULL."""
    low = F.lower(text)
    braces_match = low.startswith("{") == low.endswith("}")
    ok = low.rlike(_UUID_TEXT) & braces_match
    return F.when(ok, uuid_layout(F.regexp_replace(low, r"[{}-]", "")))
