"""Spark-native bulk import engine for a keyed film catalogue.

JSON request bodies (or JSON lines) are checked, expanded into typed and
numbered entries, validated against the import rules and merged into the
catalogue as partial upserts, batch after batch.  Every import yields a new
catalogue snapshot, a per-entry error report, a change feed and subscriber
notifications.  All work is expressed with DataFrame operations; the one
ordered, per-film state update runs inside Spark tasks over data that Spark
has hash-partitioned and sorted by film id.
"""

from bulkmerge.session import configure, work_dir

__all__ = ["configure", "work_dir"]
