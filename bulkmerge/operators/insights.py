"""Operational reports over imports, feeds, subscriber lists and the notification log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkmerge.functions.text import is_blank, normalise_email
from bulkmerge.spec import ERROR_PREFIX

# Lines per chunk when scanning one import's lines from the end: bounds the
# size of every window partition, however many lines a single import holds.
LATENESS_CHUNK = 1 << 16


def seconds_between(start, end):
    """Seconds, with microsecond precision, from column `start` to column `end`."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1e6)


def error_counts_by_rule(errors: DataFrame) -> DataFrame:
    """Validation failures per import rule; an entry breaks a rule once, so entries equal errors."""
    prefix = "^" + ERROR_PREFIX + r"[0-9]+: "
    return errors.groupBy("rule_order").agg(
        F.first(F.regexp_replace("message", prefix, "")).alias("rule"),
        F.count(F.lit(1)).alias("errors"),
        F.count(F.lit(1)).alias("entries"),
    )


def import_latency(imports: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per accepted import with runs: seconds queued before the first run and seconds until its finish."""
    j = imports.select("import_id", "received_at").join(tracked, "import_id")
    return j.select(
        "import_id",
        seconds_between("received_at", "started_at").alias("queue_seconds"),
        seconds_between("started_at", "finished_at").alias("run_seconds"),
        (F.col("attempts") > 1).alias("retried"),
    )


def notifications_per_recipient(log: DataFrame) -> DataFrame:
    """Per normalised address: messages, distinct films, first and last send."""
    n = log.select(normalise_email(F.col("email")).alias("email"), "movie_id", "created_at").filter(
        F.col("email").isNotNull()
    )
    return n.groupBy("email").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("movie_id").alias("films"),
        F.min("created_at").alias("first_sent"),
        F.max("created_at").alias("last_sent"),
    )


def subscriptions(films: DataFrame) -> DataFrame:
    """Distinct (id, normalised email) pairs of the catalogue's subscriber lists."""
    return (
        films.select("id", F.explode("subscriber_emails").alias("raw"))
        .select("id", normalise_email(F.col("raw")).alias("email"))
        .filter(F.col("email").isNotNull())
        .distinct()
    )


def recipient_films(films: DataFrame) -> DataFrame:
    """Per normalised address: the sorted ids of the films listing it."""
    return subscriptions(films).groupBy("email").agg(
        F.sort_array(F.collect_list("id")).alias("film_ids"), F.count(F.lit(1)).alias("films")
    )


def _named(entries: DataFrame, *keys: str) -> DataFrame:
    """How many entries `n` name each film, per `keys` and id.

    Entries without an id are left out by their count: Spark moves a filter on the id itself down to the raw
    entries, where it repeats their parse many times over.
    """
    return entries.groupBy(*keys, "id").agg(F.count("id").alias("n")).filter(F.col("n") > 0)


def hot_keys_per_import(entries: DataFrame) -> DataFrame:
    """Most-named id per import (ties: smallest id) with its share; partial aggregation absorbs hot ids."""
    counts = _named(entries, "import_id")
    top = counts.groupBy("import_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("id"))).alias("top"),
        F.sum("n").alias("total"),
    )
    return top.select(
        "import_id",
        F.col("top.id").alias("id"),
        (-F.col("top.neg")).alias("entries"),
        ((-F.col("top.neg")) / F.col("total")).alias("share"),
    )


def entry_lateness(lines: DataFrame) -> DataFrame:
    """Per import: lines landing after a line positioned later, and the largest such delay.

    The earliest landing among later-positioned lines is a suffix minimum.  It
    is computed in two levels: within fixed-size chunks of entry_index, and
    across the per-chunk minima, so no window partition holds a whole import.
    """
    c = lines.select("import_id", "entry_index", "landed_at").withColumn(
        "chunk", F.floor(F.col("entry_index") / LATENESS_CHUNK)
    )
    in_chunk = Window.partitionBy("import_id", "chunk").orderBy(F.col("entry_index").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    c = c.withColumn("later_in_chunk", F.min("landed_at").over(in_chunk))
    chunk_min = c.groupBy("import_id", "chunk").agg(F.min("landed_at").alias("cmin"))
    across = Window.partitionBy("import_id").orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunk_min = chunk_min.withColumn("later_chunks", F.min("cmin").over(across)).drop("cmin")
    j = c.join(chunk_min, ["import_id", "chunk"])
    ref = F.least("later_in_chunk", "later_chunks")
    j = j.withColumn("ref", ref)
    j = j.withColumn("late_by", seconds_between("ref", "landed_at"))
    return j.groupBy("import_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("late_by") > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(F.col("late_by") > 0, F.col("late_by"))), F.lit(0.0)).alias("max_late_seconds"),
    )


def redelivered_lines(entry_lines: DataFrame) -> DataFrame:
    """JSON lines delivered more than once, with their copy counts."""
    return (
        entry_lines.groupBy("import_id", "entry_index")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("landed_at"))
        .filter(F.col("copies") >= 2)
    )


def resubmitted_payloads(payloads: DataFrame) -> DataFrame:
    """Bodies held by two or more import ids, grouped by SHA-256 digest and length of the body."""
    d = payloads.select(
        "import_id", "received_at", F.sha2("body", 256).alias("digest"), F.length("body").alias("len")
    ).dropDuplicates(["import_id"])
    g = d.groupBy("digest", "len").agg(
        F.min(F.struct("received_at", "import_id")).alias("first"),
        F.sort_array(F.collect_list("import_id")).alias("import_ids"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.filter(F.col("copies") >= 2).select(
        F.col("first.import_id").alias("first_import_id"), "import_ids", "copies"
    )


def dropped_subscribers(log: DataFrame, films: DataFrame) -> DataFrame:
    """Addresses notified about a film that are no longer on its subscriber list."""
    n = log.select("movie_id", normalise_email(F.col("email")).alias("email"), "created_at").filter(
        F.col("email").isNotNull()
    )
    known = n.join(films.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    current = subscriptions(films).select(F.col("id").alias("movie_id"), "email")
    gone = known.join(current, ["movie_id", "email"], "left_anti")
    return gone.groupBy("movie_id", "email").agg(
        F.count(F.lit(1)).alias("notices"), F.max("created_at").alias("last_notified_at")
    )


def _trim_lower(x):
    return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def subscriber_list_hygiene(films: DataFrame) -> DataFrame:
    """Per-row list checks with higher-order functions: no shuffle."""
    lst = F.col("subscriber_emails")
    nonblank = F.filter(lst, lambda x: ~is_blank(x))
    blanks = F.size(F.filter(lst, is_blank)).cast("bigint")
    repeats = (F.size(nonblank) - F.size(F.array_distinct(F.transform(nonblank, _trim_lower)))).cast("bigint")
    unnorm = F.size(F.filter(nonblank, lambda x: x != _trim_lower(x))).cast("bigint")
    out = films.filter(F.size(lst) > 0).select(
        "id", blanks.alias("blanks"), repeats.alias("repeats"), unnorm.alias("unnormalised")
    )
    return out.filter((F.col("blanks") > 0) | (F.col("repeats") > 0) | (F.col("unnormalised") > 0))


def approx_distinct_recipients(films: DataFrame, log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised addresses over lists and the log."""
    a = films.select(F.explode("subscriber_emails").alias("e"))
    b = log.select(F.col("email").alias("e"))
    e = a.unionByName(b).select(normalise_email(F.col("e")).alias("e")).filter(F.col("e").isNotNull())
    return e.agg(F.approx_count_distinct("e", rsd).cast("double").alias("approx_recipients"))


def approx_run_duration_quantiles(runs: DataFrame, accuracy: int = 1000000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of job attempt durations."""
    d = runs.filter(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()).select(
        seconds_between("started_at", "finished_at").alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return d.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_ids(entries: DataFrame, share: float = 0.002) -> DataFrame:
    """Ids named by at least `share` of all entries with an id, with their counts.

    Counts are exact (partial aggregation per id). The total comes from the same
    counts within one query, so entries are read and parsed once.
    """
    counts = _named(entries)
    total = counts.agg(F.sum("n").alias("total"))
    return counts.crossJoin(total).filter(F.col("n") >= F.lit(share) * F.col("total")).select(
        "id", F.col("n").cast("double").alias("approx_entries")
    )


# Expected-result SQL (DuckDB) over the tables registered as views under their names.
_WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm_sql(x: str) -> str:
    """DuckDB expression: trim Unicode white space at both ends and lower-case."""
    return f"lower(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'))"


REDELIVERED_LINES_SQL = """
SELECT import_id, entry_index, count(*) AS copies, min(landed_at) AS landed_at
FROM entry_lines GROUP BY import_id, entry_index HAVING count(*) >= 2
"""

RECIPIENT_ACTIVITY_SQL = f"""
SELECT email, count(*) AS messages, count(DISTINCT movie_id) AS films,
       min(created_at) AS first_sent, max(created_at) AS last_sent
FROM (SELECT {_norm_sql('email')} AS email, movie_id, created_at FROM notification_log)
WHERE email <> '' GROUP BY email
"""

FILMS_PER_RECIPIENT_SQL = f"""
SELECT email, list(id ORDER BY id) AS film_ids, count(*) AS films FROM (
  SELECT DISTINCT id, {_norm_sql('e')} AS email
  FROM (SELECT id, unnest(subscriber_emails) AS e FROM films)
) WHERE email <> '' GROUP BY email
"""

DROPPED_SUBSCRIBERS_SQL = f"""
WITH log AS (
  SELECT movie_id, {_norm_sql('email')} AS email, created_at FROM notification_log
), listed AS (
  SELECT DISTINCT id, {_norm_sql('e')} AS email FROM (SELECT id, unnest(subscriber_emails) AS e FROM films)
)
SELECT movie_id, email, count(*) AS notices, max(created_at) AS last_notified_at
FROM log
WHERE email <> '' AND movie_id IN (SELECT id FROM films)
  AND NOT EXISTS (SELECT 1 FROM listed WHERE listed.id = log.movie_id AND listed.email = log.email)
GROUP BY movie_id, email
"""

LIST_HYGIENE_SQL = f"""
WITH el AS (
  SELECT id, e, regexp_matches(coalesce(e, ''), '^{_WS}*$') AS blank
  FROM (SELECT id, unnest(subscriber_emails) AS e FROM films WHERE len(subscriber_emails) > 0)
), per AS (
  SELECT id,
         count(*) FILTER (WHERE blank) AS blanks,
         count(*) FILTER (WHERE NOT blank) - count(DISTINCT CASE WHEN NOT blank THEN {_norm_sql('e')} END)
           AS repeats,
         count(*) FILTER (WHERE NOT blank AND e <> {_norm_sql('e')}) AS unnormalised
  FROM el GROUP BY id
)
SELECT id, blanks, repeats, unnormalised FROM per WHERE blanks > 0 OR repeats > 0 OR unnormalised > 0
"""

LINE_LATENESS_SQL = """
WITH l AS (SELECT DISTINCT ON (import_id, entry_index) import_id, entry_index, landed_at FROM entry_lines),
w AS (
  SELECT import_id, landed_at,
         min(landed_at) OVER (PARTITION BY import_id ORDER BY entry_index DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later
  FROM l
), d AS (SELECT import_id, epoch_us(landed_at) - epoch_us(later) AS late_us FROM w)
SELECT import_id, count(*) AS lines, count(*) FILTER (WHERE late_us > 0) AS late_lines,
       coalesce(max(late_us) FILTER (WHERE late_us > 0), 0) / 1e6 AS max_late_seconds
FROM d GROUP BY import_id
"""

RESUBMITTED_BODIES_SQL = """
WITH p AS (SELECT DISTINCT ON (import_id) import_id, received_at, body FROM payloads)
SELECT arg_min(import_id, (received_at, import_id)) AS first_import_id,
       list(import_id ORDER BY import_id) AS import_ids, count(*) AS copies
FROM p GROUP BY body HAVING count(*) >= 2
"""
