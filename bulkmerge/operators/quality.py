"""Catalogue audits: record rules, table constraints, keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.rules import constraint_violations, record_rule_violations
from bulkmerge.functions.status import edit_status


def validate_records(films: DataFrame) -> DataFrame:
    """One row per film and broken record rule (presence, numericality, inclusion)."""
    v = record_rule_violations(F.col("title"), F.col("description"), F.col("rating"), F.col("publishing_status"))
    return films.select("id", F.explode(v).alias("v")).select("id", "v.field", "v.rule")


def check_constraints(films: DataFrame) -> DataFrame:
    """One row per row and broken table constraint (not-null, rating range, status list)."""
    cols = {c: F.col(c) for c in films.columns}
    return films.select("id", F.explode(constraint_violations(cols)).alias("v")).select("id", "v.field", "v.rule")


def audit_films(films: DataFrame) -> DataFrame:
    """Record-rule and constraint violations as one report without repeated rows."""
    model = validate_records(films).withColumn("source", F.lit("model"))
    table = check_constraints(films).withColumn("source", F.lit("table"))
    return model.unionByName(table).select("id", "source", "field", "rule").distinct()


def filter_status(films: DataFrame, status: str) -> DataFrame:
    """Films whose status equals `status` exactly (pushed down to the scan)."""
    return films.filter(F.col("publishing_status") == status)


def find_duplicate_keys(entries: DataFrame) -> DataFrame:
    """(import_id, id) named by two or more entries of one import."""
    return (
        entries.groupBy("import_id", "id")
        .agg(F.count("id").alias("n"))
        .filter(F.col("n") >= 2)
    )


def find_orphans(log: DataFrame, films: DataFrame) -> DataFrame:
    """Log rows whose movie_id names no stored film."""
    return log.join(films.select(F.col("id").alias("movie_id")), "movie_id", "left_anti").select(
        "id", "email", "movie_id", "created_at"
    )


def fetch_changed(films: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows for a list of ids; repeated ids match once, unknown ids vanish."""
    return films.join(keys.select(F.col("id")), "id", "left_semi")


def set_published(edits: DataFrame, films: DataFrame) -> DataFrame:
    """Direct-edit publish rule applied to each edit of a stored film, judged alone."""
    stored = films.select(F.col("id").alias("film_id"), F.col("publishing_status").alias("old_status"))
    return edits.join(stored, "film_id").select(
        "edit_id", "film_id", "old_status", edit_status(F.col("old_status"), F.col("published")).alias("new_status")
    )


# Expected-result SQL (DuckDB) over the tables registered as views under their names.
# Unicode white space, as Java's (?U)\s matches it.
_WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PUBLISHED_FILMS_SQL = "SELECT * FROM films WHERE publishing_status = 'published'"

ORPHAN_LOG_ROWS_SQL = """
SELECT l.id, l.email, l.movie_id, l.created_at FROM notification_log l
WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.id = l.movie_id)
"""

NOTIFIED_FILMS_SQL = "SELECT * FROM films WHERE id IN (SELECT movie_id FROM notification_log)"

RECORD_RULE_VIOLATIONS_SQL = f"""
SELECT id, 'title' AS field, 'presence' AS rule FROM films
 WHERE title IS NULL OR regexp_matches(title, '^{_WS}*$')
UNION ALL SELECT id, 'description', 'presence' FROM films
 WHERE description IS NULL OR regexp_matches(description, '^{_WS}*$')
UNION ALL SELECT id, 'rating', 'numericality' FROM films
 WHERE rating IS NULL OR rating < 1 OR rating > 5
UNION ALL SELECT id, 'publishing_status', 'inclusion' FROM films
 WHERE publishing_status IS NULL OR publishing_status NOT IN ('unpublished', 'published', 'archived')
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT id, 'title' AS field, 'not_null' AS rule FROM films WHERE title IS NULL
UNION ALL SELECT id, 'description', 'not_null' FROM films WHERE description IS NULL
UNION ALL SELECT id, 'rating', 'not_null' FROM films WHERE rating IS NULL
UNION ALL SELECT id, 'publishing_status', 'not_null' FROM films WHERE publishing_status IS NULL
UNION ALL SELECT id, 'created_at', 'not_null' FROM films WHERE created_at IS NULL
UNION ALL SELECT id, 'updated_at', 'not_null' FROM films WHERE updated_at IS NULL
UNION ALL SELECT id, 'rating', 'movies_rating_check' FROM films WHERE rating < 1 OR rating > 5
UNION ALL SELECT id, 'publishing_status', 'movies_publishing_status_check' FROM films
 WHERE publishing_status NOT IN ('unpublished', 'published', 'archived')
"""

FILM_AUDIT_SQL = f"""
SELECT DISTINCT id, source, field, rule FROM (
  SELECT id, 'model' AS source, field, rule FROM ({RECORD_RULE_VIOLATIONS_SQL})
  UNION ALL
  SELECT id, 'table' AS source, field, rule FROM ({CONSTRAINT_VIOLATIONS_SQL})
)
"""

PUBLISH_RULE_SQL = """
SELECT e.edit_id, e.film_id, f.publishing_status AS old_status,
       CASE WHEN e.published THEN 'published' ELSE f.publishing_status END AS new_status
FROM (SELECT DISTINCT * FROM film_edits) e JOIN films f ON f.id = e.film_id
"""
