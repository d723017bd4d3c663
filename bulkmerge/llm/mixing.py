"""Mixing sources to target shares, with whole copies of whole documents.

A source whose target is 1.3 times its size takes every document once and 0.3 of a second time. The
fractions become whole by pivotal rounding: two documents trade words at random until one of them is
taken wholly or not at all, so the words taken from a source never change and every document keeps
its expected share. Rounding runs in chunks of some hundred documents; each chunk leaves one open
document at most, and those are rounded by the next level of a tree until one is open per source, which is taken if half of it or more is due.
Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_or_shuffled, written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, the share of all words to take, and the most copies of a document.
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
#: Documents rounded together, on average.
CHUNK = 100

# Open documents x meet the held one h in turn, long ones first, so that a short one is left over.
# `down` is the mass h can lose to x, `up` what it can gain.
_ROUND = """
aggregate(
  array_sort(units),
  named_struct('h', filter(units, u -> false), 'done', transform(filter(units, u -> false), u -> named_struct('unit', u, 'extra', 0))),
  (s, x) -> if(size(s.h) = 0, named_struct('h', array(x), 'done', s.done),
    transform(
      transform(s.h, h -> named_struct('h', h,
        'down', least(h.w * h.p, x.w * (1 - x.p)), 'up', least(h.w * (1 - h.p), x.w * x.p))),
      t -> CASE
        WHEN x.u * (t.down + t.up) < t.up AND t.down = t.h.w * t.h.p THEN named_struct(
          'h', array({x_gains}), 'done', array_append(s.done, named_struct('unit', t.h, 'extra', 0)))
        WHEN x.u * (t.down + t.up) < t.up THEN named_struct(
          'h', array({h_loses}), 'done', array_append(s.done, named_struct('unit', x, 'extra', 1)))
        WHEN t.up = t.h.w * (1 - t.h.p) THEN named_struct(
          'h', array({x_loses}), 'done', array_append(s.done, named_struct('unit', t.h, 'extra', 1)))
        ELSE named_struct(
          'h', array({h_gains}), 'done', array_append(s.done, named_struct('unit', x, 'extra', 0)))
      END)[0]))
"""


def _rounding() -> Column:
    unit = "named_struct('order', {0}.order, 'u', {0}.u, 'doc_id', {0}.doc_id, 'size', {0}.size, 'rows', {0}.rows, 'w', {0}.w, 'p', greatest(0D, least(1D, {0}.p {1} / {0}.w)))"
    return F.expr(
        _ROUND.format(
            x_gains=unit.format("x", "+ t.down"),
            h_loses=unit.format("t.h", "- t.down"),
            x_loses=unit.format("x", "- t.up"),
            h_gains=unit.format("t.h", "+ t.up"),
        )
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, documents, source_size, target) from `sizes` (source, size).

    Sources in code-point order, null last, take the weights in turn and share `share` of all words by
    them. No target exceeds MOST_COPIES times its source's size; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # With sources in the order in which they fill up, the common level is the greatest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - F.coalesce(before, F.lit(0.0))) / left
    return weighted.withColumn("level", level).select(
        "source",
        "documents",
        "source_size",
        F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of `docs` (doc_id, text, source, ...).

    `size` counts words (0 for null texts), `copies` is 0 to 2 and `taken` is copies times size. The words
    taken from a source differ from its target by less than one document. Rows that agree in doc_id,
    source and size share one decision. The same rows, weights and seed give the same mix. An empty
    table gives an empty result; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("rows")),
        "mixing_units",
    )
    targets = written(source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share), "mixing_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = units.join(
        small_or_shuffled(targets.withColumnRenamed("source", "s").withColumn("rate", rate)), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s")
    whole = F.floor("rate")
    chance = lambda level: F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(level)), F.lit(1 << 40)) / float(1 << 40)
    open_units = rated.filter((F.col("size") > 0) & (F.col("rate") > whole)).select(
        "source",
        F.ceil(F.col("documents") / CHUNK).alias("chunks"),
        F.pmod(F.xxhash64("size", "doc_id", F.lit(seed)), F.ceil(F.col("documents") / CHUNK)).alias("chunk"),
        "doc_id", "size", "rows",
        (F.col("size") * F.col("rows")).cast("double").alias("w"),
        (F.col("rate") - whole).alias("p"),
    )
    most = targets.agg(F.max("documents")).first()[0] or 0
    level, decided = 0, []
    while True:
        chunks = most = -(-most // CHUNK)
        rounded = written(
            open_units.withColumn("u", chance(level))
            .groupBy("source", "chunks", "chunk")
            .agg(F.collect_list(F.struct((-F.col("w")).alias("order"), "u", "doc_id", "size", "rows", "w", "p")).alias("units"))
            .select("source", "chunks", "chunk", _rounding().alias("r")),
            "mixing_level",
        )
        decided.append(rounded.select("source", F.explode("r.done").alias("d")).select("source", "d.unit.*", "d.extra"))
        held = rounded.select("source", "chunks", "chunk", F.explode("r.h").alias("h"))
        level += 1
        if chunks <= 1:
            last = held.select("source", "h.*")
            decided.append(last.withColumn("extra", (F.col("p") >= 0.5).cast("int")))
            break
        fewer = F.ceil(F.col("chunks") / CHUNK)
        open_units = held.select("source", fewer.alias("chunks"), F.pmod("chunk", fewer).alias("chunk"), "h.*").drop("order", "u")
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    extra = extra.filter("extra = 1").select(
        F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"), "extra"
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    copies = (whole + F.coalesce("extra", F.lit(0))).cast("int")
    return (
        rated.join(extra, same, "left")
        .withColumn("copies", copies)
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with the number of the copy."""
    taken = mix(docs, weights, share).filter("copies > 0")
    taken = written(taken.select("doc_id", "source", "size", "copies").distinct(), "mixture").toDF("_d", "_s", "_z", "_copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s")) & (size == F.col("_z"))
    return (
        docs.join(small_or_shuffled(taken), same)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_d", "_s", "_z", "_copies")
    )
