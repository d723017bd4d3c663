"""Validation rules of imports, records and table constraints as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bulkmerge.functions.text import is_blank
from bulkmerge.spec import ERROR_PREFIX, IMPORT_RULES, RATING_MAX, RATING_MIN, STATUSES


def rating_in_range(rating: Column) -> Column:
    return rating.between(RATING_MIN, RATING_MAX)


def rating_ok(rating: Column) -> Column:
    """Import rule 4 passes: no rating given, or one from 1 to 5."""
    return rating.isNull() | rating_in_range(rating)


def valid_as_new(title: Column, description: Column, rating: Column) -> Column:
    """The entry would pass the import rules for a film that does not exist yet."""
    return title.isNotNull() & description.isNotNull() & rating.isNotNull() & rating_in_range(rating)


def entry_is_valid(exists: Column, title: Column, description: Column, rating: Column) -> Column:
    """Import rules: full fields for new films, an in-range rating whenever one is given."""
    return F.coalesce(
        F.when(exists, rating_ok(rating)).otherwise(valid_as_new(title, description, rating)),
        F.lit(False),
    )


def broken_import_rules(exists: Column, title: Column, description: Column, rating: Column) -> Column:
    """array<struct<rule_order, text>> of the import rules an entry breaks, in rule order."""
    new = ~F.coalesce(exists, F.lit(False))
    conds = (
        new & title.isNull(),
        new & description.isNull(),
        new & rating.isNull(),
        rating.isNotNull() & ~rating_in_range(rating),
    )
    items = [
        F.when(c, F.struct(F.lit(order).alias("rule_order"), F.lit(text).alias("text")))
        for c, (order, text) in zip(conds, IMPORT_RULES)
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def error_message(entry_index: Column, text: Column) -> Column:
    return F.concat(F.lit(ERROR_PREFIX), entry_index.cast("string"), F.lit(": "), text)


def record_rule_violations(title: Column, description: Column, rating: Column, status: Column) -> Column:
    """array<struct<field, rule>> of the record rules a film row breaks."""
    checks = (
        ("title", "presence", is_blank(title)),
        ("description", "presence", is_blank(description)),
        ("rating", "numericality", rating.isNull() | ~rating_in_range(rating)),
        ("publishing_status", "inclusion", status.isNull() | ~status.isin(*STATUSES)),
    )
    items = [
        F.when(c, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
        for field, rule, c in checks
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def constraint_violations(cols: dict[str, Column]) -> Column:
    """array<struct<field, rule>> of the table constraints a catalogue row breaks.

    A NULL never breaks a check constraint; blank text passes every constraint.
    """
    items = []
    for name in ("title", "description", "rating", "publishing_status", "created_at", "updated_at"):
        items.append(
            F.when(cols[name].isNull(), F.struct(F.lit(name).alias("field"), F.lit("not_null").alias("rule")))
        )
    rating = cols["rating"]
    status = cols["publishing_status"]
    items.append(
        F.when(
            rating.isNotNull() & ~rating_in_range(rating),
            F.struct(F.lit("rating").alias("field"), F.lit("movies_rating_check").alias("rule")),
        )
    )
    items.append(
        F.when(
            status.isNotNull() & ~status.isin(*STATUSES),
            F.struct(F.lit("publishing_status").alias("field"), F.lit("movies_publishing_status_check").alias("rule")),
        )
    )
    return F.filter(F.array(*items), lambda x: x.isNotNull())
