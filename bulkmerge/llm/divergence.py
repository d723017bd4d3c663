"""Which sources of a language use its words most differently, and the words that set each source apart.

Every (language, source) group gives each term of its language a smoothed share of all its words. Two groups lie as
far apart as the sum of the differences of their shares over all terms. Each unordered pair of groups is one task: it
merges their sorted (term id, count) arrays and prices overlaps, terms that one side lacks and terms that both lack.
Arrays are cut into blocks of terms, so that a task's memory does not grow with the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_or_shuffled, written

#: Documents of a language that must hold a term for it to count.
DOCUMENTS = 30
#: Occurrences added to every term, so that absent ones have a share too.
SMOOTHING = 5
#: Shares are whole numbers of billionths, and one.
UNIT_STEPS, STEP = 3, 1000
#: Terms reported for each source.
TERMS = 50
#: Terms of a block, and distinct terms that a task gathers before it hands them on.
BLOCK_TERMS, GATHERED = 1 << 16, 200_000

# Bytes of a term: ASCII letters, lower-cased, and everything beyond ASCII. Others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences of every term in each group, and documents that hold it."""

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in found.items():
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * len(counts), pa.string()),
                    "source": pa.array([source] * len(counts), pa.string()),
                    "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "n": pa.array(list(counts.values()), pa.int64()),
                    "documents": pa.array([documents[term] for term in counts], pa.int64()),
                }
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                counts, documents = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_py().translate(_TERM_BYTES).split()
                held -= len(counts)
                counts.update(terms)
                documents.update(set(terms))
                held += len(counts)
                if held > GATHERED:
                    yield from rows(found)
                    found, held = {}, 0
        yield from rows(found)

    empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*empty).mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / total), exact for totals up to 9 * 10**15."""
    whole, rest = np.divmod(counts + SMOOTHING, total)
    for _ in range(UNIT_STEPS):
        more, rest = np.divmod(rest * STEP, total)
        whole = whole * STEP + more
    return whole + 1


def _share(count: str, total: str) -> Column:
    """The same share as a column."""
    unit = STEP**UNIT_STEPS
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(20, 0)) * {unit}bd) div cast({total} as decimal(20, 0))")


def merged_distance(
    x: tuple[np.ndarray, np.ndarray, int], y: tuple[np.ndarray, np.ndarray, int], terms: int
) -> int:
    """Summed difference of the shares of two groups over `terms` terms.

    A group is (sorted term ids, their counts, total); terms that it does not name have no occurrences.
    """
    if len(x[0]) > len(y[0]):
        x, y = y, x
    (ids, counts, total), (other_ids, other_counts, other_total) = x, y
    none = np.zeros(1, dtype=np.int64)
    absent, other_absent = (int(shares(none, t)[0]) if t else 0 for t in (total, other_total))
    # The ids ascend, so every search starts from the place of the one before and skips what lies between.
    at = np.searchsorted(other_ids, ids)
    both = np.zeros(len(ids), dtype=bool)
    inside = at < len(other_ids)
    both[inside] = other_ids[at[inside]] == ids[inside]
    only_other = np.ones(len(other_ids), dtype=bool)
    only_other[at[both]] = False
    distance = (terms - len(ids) - int(only_other.sum())) * abs(absent - other_absent)
    if len(ids):
        own = shares(counts, total)
        distance += int(np.abs(own[both] - shares(other_counts[at[both]], other_total)).sum())
        distance += int(np.abs(own[~both] - other_absent).sum())
    if only_other.any():
        distance += int(np.abs(shares(other_counts[only_other], other_total) - absent).sum())
    return distance


def _pair_distances(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources a < b of a language."""
    partners = groups.select("lang", F.col("source").alias("partner"))
    sides = blocks.join(small_or_shuffled(partners), "lang").filter("source <> partner")
    sides = sides.withColumn("a", F.least("source", "partner")).withColumn("b", F.greatest("source", "partner"))
    key = ["lang", "a", "b", "block"]

    def group(side: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        ids, counts = (side[c].combine_chunks().flatten().to_numpy() for c in ("ids", "counts"))
        return ids, counts, side["total"][0].as_py()

    def price(left: pa.Table, right: pa.Table) -> pa.Table:
        value = merged_distance(group(left), group(right), left["terms"][0].as_py())
        return pa.table({"lang": left["lang"], "a": left["a"], "b": left["b"], "value": pa.array([value], pa.int64())})

    # New names for the columns of one side keep Spark from taking the two for the same table.
    left, right = sides.filter("source = a"), sides.filter("source = b").toDF(*sides.columns)
    priced = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(price, "lang string, a string, b string, value long")
    return priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, documents: int = DOCUMENTS, terms: int = TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) group of `docs` (lang, source, text, ...).

    Part `pair` names every other source of the language, the most different first; part `term` names the `terms`
    terms whose share in the source exceeds that in its whole language the most. A term is a run of letters (any
    characters beyond ASCII count as such), A-Z lower-cased; those in fewer than `documents` documents of the
    language do not count. Values are in billionths of all words. Null text, lang and source are read as ''; a group
    without terms is compared like any other; repeated rows count again; an empty table gives an empty result.
    """
    counts = written(term_counts(docs), "term_counts")
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= documents)
    )
    kept = written(kept.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("lang_words"))
    used = written(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used_terms")
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    groups = (
        named.distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select(
            "lang",
            "source",
            F.coalesce("size", F.lit(0)).alias("size"),
            (F.coalesce("words", F.lit(0)) + SMOOTHING * F.coalesce("size", F.lit(0))).alias("total"),
            (F.coalesce("lang_words", F.lit(0)) + SMOOTHING * F.coalesce("size", F.lit(0))).alias("lang_total"),
        )
    )
    groups = written(groups, "term_groups")

    # Every group has every block of its language, so that both sides of a pair are always there.
    parts = F.floor(F.col("size") / BLOCK_TERMS) + 1
    block = F.pmod(F.xxhash64("id"), parts).alias("block")
    sizes = small_or_shuffled(groups.select("lang", "size").distinct())
    block_terms = kept.join(sizes, "lang").groupBy("lang", block).agg(F.count("*").alias("terms"))
    arrays = (
        used.join(sizes, "lang")
        .groupBy("lang", "source", block)
        .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("pairs"))
        .select("lang", "source", "block", F.col("pairs.id").alias("ids"), F.col("pairs.n").alias("counts"))
    )
    none = F.array().cast("array<long>")
    blocks = (
        groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("block"))
        .join(block_terms, ["lang", "block"], "left")
        .join(arrays, ["lang", "source", "block"], "left")
        .select(
            "lang", "source", "block", "total", F.coalesce("terms", F.lit(0)).alias("terms"),
            F.coalesce("ids", none).alias("ids"), F.coalesce("counts", none).alias("counts"),
        )
    )
    pairs = written(_pair_distances(written(blocks, "term_blocks"), groups), "source_pairs")
    both_ways = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        pairs.select("lang", "b", "a", "value")
    )

    totals = small_or_shuffled(groups.select("lang", "source", "total", "lang_total"))
    over = (
        used.join(totals, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"))
        .filter("value > 0")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place)
        for part, rows in (("pair", both_ways), ("term", over))
    ]
    return ranked[0].union(ranked[1].filter(F.col("rank") <= terms))
