"""Publishing status rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def initial_status(published: Column) -> Column:
    """Status of a film created by an import: true publishes, false or NULL does not."""
    return F.when(published, "published").otherwise("unpublished")


def next_status(status: Column, published: Column) -> Column:
    """Import transition of an existing film's status by the three-valued flag.

    NULL keeps any status; true publishes; false archives a published film and
    otherwise gives `unpublished` (so archived with false becomes unpublished).
    """
    return (
        F.when(published.isNull(), status)
        .when(published, "published")
        .when(status.eqNullSafe("published"), "archived")
        .otherwise("unpublished")
    )


def edit_status(status: Column, published: Column) -> Column:
    """Direct-edit publish rule: true publishes, false or NULL keeps the status."""
    return F.when(published.eqNullSafe(True), "published").otherwise(status)
