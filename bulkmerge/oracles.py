"""Expected-result SQL (DuckDB dialect) per query name, for queries that plain SQL states exactly.

Each statement runs over the catalogue tables registered as views under their
table names.  The SQL itself lives beside the operator it checks.
"""

from bulkmerge.operators import insights, ledger, quality

ORACLES: dict[str, str] = {
    "filter_status": quality.PUBLISHED_FILMS_SQL,
    "find_orphans": quality.ORPHAN_LOG_ROWS_SQL,
    "fetch_changed": quality.NOTIFIED_FILMS_SQL,
    "validate_records": quality.RECORD_RULE_VIOLATIONS_SQL,
    "check_constraints": quality.CONSTRAINT_VIOLATIONS_SQL,
    "audit_films": quality.FILM_AUDIT_SQL,
    "set_published": quality.PUBLISH_RULE_SQL,
    "track_import": ledger.IMPORT_ATTEMPTS_SQL,
    "redelivered_lines": insights.REDELIVERED_LINES_SQL,
    "notifications_per_recipient": insights.RECIPIENT_ACTIVITY_SQL,
    "recipient_films": insights.FILMS_PER_RECIPIENT_SQL,
    "dropped_subscribers": insights.DROPPED_SUBSCRIBERS_SQL,
    "subscriber_list_hygiene": insights.LIST_HYGIENE_SQL,
    "entry_lateness": insights.LINE_LATENESS_SQL,
    "resubmitted_payloads": insights.RESUBMITTED_BODIES_SQL,
}
