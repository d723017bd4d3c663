"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Every text is the set of its distinct five-word shingles. All texts order their shingles alike,
frequent ones last, and post only a prefix of that order. Two sets of Jaccard similarity t share at
least k of the shingles in prefixes of length n - ceil(t n) + k, so a text whose prefix would meet
many others posts a longer one and asks for correspondingly more shared shingles (its `need`) before
a pair is verified. Copies with equal sets are one node throughout.

Large groups never become all their pairs. A posted shingle first pairs its nodes with one hub only,
the node whose shingles are the most common, which tends to be the text that the others were copied
from. Pairs inside one component need no further look. Those of different components become candidates
only if their parity sketches allow it: a shingle flips one bit of a sketch, so two sketches differ in
at most as many bits as the sets differ in shingles. Where many texts hold a shingle, they are compared
with a few central ones of them only. Two texts that these do not link, and that differ much from what the central
ones say, must also have shingles in common that those lack, and are found by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .storage import small_or_shuffled, written
from .text_blocks import blocks, mix, shingle_sets

#: Words in a shingle and least similarity in percent.
WORDS = 5
SIMILARITY = 80
#: The most frequent shingles whose counts order the prefixes: at most 4 MB to broadcast, at any input
#: size. The order decides the work only; results are the same under any order.
ORDERED = 1 << 18
#: Matches asked of a text of n shingles: over n / 40, so that one shared passage seldom makes a candidate, and
#: at most n / 20 or 8.
LEAST_PER, MOST_PER, MOST_NEEDED = 40, 20, 8
#: Other texts expected behind a shingle that is not frequent, and the cost of verifying a pair for each
#: shingle of the text, against that of one posting.
RARE, VERIFY_COST = 0.05, 0.05
#: 64-bit words of a parity sketch.
SKETCH = 8
#: Texts behind a shingle that are compared each with each; more are compared with so many central ones.
FEW, CENTRES = 8, 8
#: Shingles gathered by a task before it counts and hands on those it met repeatedly.
COUNTED = 1_000_000


def _repeated(gathered: list[np.ndarray]) -> pa.RecordBatch:
    tokens = np.sort(np.concatenate(gathered)) if gathered else np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1]))) if len(tokens) else np.zeros(0, int)
    counts = np.diff(np.append(starts, len(tokens)))
    often = counts > 1
    return pa.record_batch(
        {"token": tokens[starts[often]].view(np.int64), "documents": counts[often].astype(np.int64)}
    )


def shingle_counts(docs: DataFrame, words: int = WORDS, most: int = ORDERED) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents hold, sorted, with their counts.

    Counts cover all documents; a shingle met once among the documents a task gathers adds nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                for tokens in shingle_sets(block, words):
                    gathered.append(tokens)
                    held += len(tokens)
                if held >= COUNTED:
                    yield _repeated(gathered)
                    gathered, held = [], 0
        yield _repeated(gathered)

    top = (
        docs.select("text")
        .mapInArrow(count, "token long, documents long")
        .groupBy("token")
        .agg(F.sum("documents").alias("documents"))
        .orderBy(F.desc("documents"), "token")
        .limit(most)
        .toArrow()
    )
    tokens = top["token"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["documents"].to_numpy()[order]


def node_of(tokens: np.ndarray) -> int | None:
    """Identifies a shingle set; null for the empty one."""
    return int(mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else None


def prefix_of(tokens: np.ndarray, counts: np.ndarray, similarity: int) -> tuple[np.ndarray, int]:
    """The shingles to post and the matches needed, given each shingle's count (0: not frequent)."""
    often = np.flatnonzero(counts)
    if len(often):
        late = often[np.lexsort((tokens[often], counts[often]))]
        order = np.concatenate((np.flatnonzero(counts == 0), late))
        tokens, counts = tokens[order], counts[order]
    n = len(tokens)
    shortest = n - (n * similarity + 99) // 100 + 1
    steps = np.arange(n // LEAST_PER + 1, min(max(MOST_NEEDED, n // MOST_PER + 1), n - shortest + 1) + 1)
    met = np.cumsum(counts[: shortest + steps[-1] - 1] + RARE)[shortest + steps[0] - 2 :]
    # Pairs with so many matches are at most all matches divided by that number.
    need = int(steps[np.argmin(steps + met * (1 + n * VERIFY_COST / steps))])
    return tokens[: shortest + need - 1], need


def sketch_of(tokens: np.ndarray) -> np.ndarray:
    """For each bit of the sketch, whether an odd number of shingles falls on it."""
    bits = np.bincount((tokens & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def shingle_profiles(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, node, n_shingles, need, common, prefix, s0, s1, ...) for every row of `docs`.

    `common` is the mean count of its shingles, s0 and so on are the words of its sketch.
    A task leaves the prefix out where it has already posted that of an equal set.
    """
    common, documents = shingle_counts(docs, words)
    shared = docs.sparkSession.sparkContext.broadcast((common, documents))
    schema = "doc_id long, node long, n_shingles long, need int, common long, prefix array<long>"
    schema += "".join(f", s{i} long" for i in range(SKETCH))
    columns = [x.split()[0] for x in schema.split(", ")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, documents = shared.value
        hit = np.zeros(1 << 22, dtype=bool)
        hit[common >> np.uint64(42)] = True
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column(1)):
                nodes, sizes, needs, commons, ends, posted, sketches = [], [], [], [], [0], [], []
                for tokens in shingle_sets(block, words):
                    node, need, common_to, prefix = node_of(tokens), 0, 0, tokens[:0]
                    if node is not None and node not in seen:
                        seen.add(node)
                        counts = np.zeros(len(tokens), dtype=np.int64)
                        maybe = np.flatnonzero(hit[tokens >> np.uint64(42)])
                        if len(maybe):
                            at = np.minimum(np.searchsorted(common, tokens[maybe]), len(common) - 1)
                            counts[maybe] = np.where(common[at] == tokens[maybe], documents[at], 0)
                        common_to = int(counts.sum()) // len(tokens)
                        prefix, need = prefix_of(tokens, counts, similarity)
                    nodes.append(node)
                    sizes.append(len(tokens))
                    needs.append(need)
                    commons.append(common_to)
                    sketches.append(sketch_of(tokens))
                    posted.append(prefix)
                    ends.append(ends[-1] + len(prefix))
                words_of_sketch = np.array(sketches).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(nodes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(needs, pa.int32()),
                        pa.array(commons, pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.concatenate(posted).view(np.int64))
                        ),
                        *(pa.array(np.ascontiguousarray(x)) for x in words_of_sketch),
                    ],
                    columns,
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, schema
    )


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(node, tokens) of the documents named by `ids`."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = [x for x in shingle_sets(block, words) if len(x)]
                yield pa.record_batch(
                    {
                        "node": pa.array([node_of(x) for x in sets], pa.int64()),
                        "tokens": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                    }
                )

    chosen = docs.join(small_or_shuffled(ids.distinct()), "doc_id", "left_semi")
    return chosen.select("text").mapInArrow(collect, "node long, tokens array<long>")


def _may_link(x: str, y: str) -> Column:
    """Whether sizes and sketches of two nodes, whose columns end in `x` and `y`, allow a link."""
    n, m = F.col(f"n{x}"), F.col(f"n{y}")
    differ = sum((F.bit_count(F.col(f"s{i}{x}").bitwiseXOR(F.col(f"s{i}{y}"))) for i in range(SKETCH)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY) & (
        differ * (100 + SIMILARITY) <= (n + m) * (100 - SIMILARITY)
    )


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) looked at among (a, b, matches), without those `known`, and the linked ones of them."""
    side = lambda x: nodes.select(*(F.col(c).alias(x if c == "node" else f"{c}_{x}") for c in nodes.columns))
    pairs = pairs if known is None else pairs.join(known, ["a", "b"], "left_anti")
    kept = written(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter("matches >= least(need_a, need_b)")
        .filter(_may_link("_a", "_b"))
        .select("a", "b", "n_a", "n_b", "doc_id_a", "doc_id_b"),
        "candidate_pairs",
    )
    ids = kept.select(F.col("doc_id_a").alias("doc_id")).union(kept.select("doc_id_b"))
    sets = written(_sets(docs, ids, words), "shingle_sets")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    linked = written(
        kept.join(sets.toDF("a", "tokens_a"), "a")
        .join(sets.toDF("b", "tokens_b"), "b")
        .filter(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * SIMILARITY)
        .select("a", "b"),
        "linked_pairs",
    )
    return kept.select("a", "b"), linked


def _similar(common: Column, n: Column, m: Column) -> Column:
    """Whether sets of `n` and `m` shingles with so many in common are linked."""
    return common * (100 + SIMILARITY) >= (n + m) * SIMILARITY


def _crowd_pairs(docs: DataFrame, stars: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) that may link different components among the nodes around each hub.

    `stars` holds (hub, node, component), the hub's own row included. Take all shingles of a few central nodes: two
    nodes have at most the smaller of their shares of these in common, and what both hold beside them. So a pair is
    linked to the same central node, or close to them on both sides, or it shares shingles that they lack. As a link
    takes 80% of either set, a part of those shingles is enough to find it.
    """
    sketch = [f"s{i}" for i in range(SKETCH)]
    stars = stars.join(nodes.select("node", "doc_id", "common", *sketch), "node")
    sets = written(_sets(docs, stars.select("doc_id"), words), "crowd_sets")
    rank = F.row_number().over(Window.partitionBy("hub").orderBy(F.desc("common"), F.desc("node")))
    centres = (
        stars.select("hub", "node", "component", "common")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= CENTRES)
        .join(sets, "node")
        .groupBy("hub")
        .agg(F.collect_list(F.struct("node", "component", "tokens")).alias("centres"))
    )
    linked = F.filter(
        "centres",
        lambda c: _similar(F.size(F.array_intersect("tokens", c["tokens"])), F.size("tokens"), F.size(c["tokens"])),
    )
    beside = F.array_sort(F.array_except("tokens", F.flatten("centres.tokens")))
    around = (
        stars.join(sets, "node")
        .join(centres, "hub")
        .select("hub", "node", "component", *sketch, F.size("tokens").alias("n"), beside.alias("beside"),
                F.transform(linked, lambda c: F.struct(c["node"], c["component"])).alias("links"))
        .withColumn("near", F.col("n") - F.size("beside"))
    )
    # A link takes at least so many of the shingles beside the central ones: one of them is among the rest and one more.
    least = F.greatest(F.lit(1), F.ceil(F.col("n") * SIMILARITY / 100) - F.col("near")).cast("int")
    posted = F.slice("beside", F.lit(1), F.greatest(F.lit(0), F.size("beside") - least + 1))
    around = written(around.withColumn("beside", posted), "crowds")
    central = around.select("node", "component", F.explode("links").alias("to")).filter("component <> to.component")

    columns = ["node", "component", "n", "near", "links", *sketch]
    side = lambda rows, k, *keys: rows.select(*keys, *(F.col(c).alias(f"{c}_{k}") for c in columns))
    apart = (
        (F.col("component_x") != F.col("component_y"))
        & ~F.arrays_overlap("links_x.node", "links_y.node")
        & _may_link("_x", "_y")
    )
    close = around.filter(F.col("near") * 100 >= F.col("n") * SIMILARITY)
    # Of two nodes linked to the hub neither needs a look.
    both_close = (
        side(close.filter(~F.array_contains("links.node", F.col("hub"))), "x", "hub")
        .join(side(close, "y", "hub"), "hub")
        .filter(apart & _similar(F.least("near_x", "near_y"), F.col("n_x"), F.col("n_y")))
    )
    postings = around.select("hub", "node", "component", F.explode("beside").alias("token"))
    mixed = postings.groupBy("hub", "token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    postings = postings.join(mixed.filter("lo <> hi").select("hub", "token"), ["hub", "token"]).select("hub", "token", "node")
    members = around.select("hub", *columns).dropDuplicates(["hub", "node"])
    postings = written(postings.distinct().join(members, ["hub", "node"]), "beside_hubs")
    sharing = (
        side(postings, "x", "hub", "token")
        .join(side(postings, "y", "hub", "token"), ["hub", "token"])
        .filter(apart & (F.col("node_x") < F.col("node_y")))
    )
    pairs = central.select("node", "to.node").toDF("x", "y")
    for found in (both_close, sharing):
        pairs = pairs.union(found.select("node_x", "node_y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text, ...).

    Two texts are linked when the Jaccard similarity of their shingle sets is 0.8 or more;
    `component_id` is the least doc_id reachable through links. A null or blank text has no shingles
    and is linked with nothing; a text of fewer words is one shingle. Repeated rows come out as often
    as they went in; an empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(shingle_profiles(docs, words), "shingle_profiles")
    sketch = [f"s{i}" for i in range(SKETCH)]
    nodes = written(
        profiles.filter("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_shingles").alias("n"),
            *(F.max(c).alias(c) for c in ("need", "common", *sketch)),
        ),
        "shingle_nodes",
    )
    postings = profiles.select(F.explode("prefix").alias("token"), "node")
    shared = postings.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).filter("lo <> hi")
    matches = written(postings.join(shared.select("token").hint("shuffle_hash"), "token").distinct(), "shared_postings")
    # A text links only texts of 80% of its size or more, each of which asks for so many matches at least.
    fewest = F.floor(F.ceil(F.col("n") * SIMILARITY / 100) / LEAST_PER) + 1
    able = matches.groupBy("node").agg(F.count("*").alias("matches")).join(nodes, "node").filter(F.col("matches") >= fewest)
    matches = written(matches.join(able.select("node", "common"), "node"), "able_postings")

    hubs = matches.groupBy("token").agg(F.max_by("node", F.struct("common", "node")).alias("hub"))
    spokes = (
        matches.select("token", "node")
        .join(hubs, "token")
        .filter("node <> hub")
        .groupBy(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .agg(F.count("*").alias("matches"))
    )
    checked, links = _verified(docs, spokes, nodes, words)
    labels = components(links)

    placed = written(
        matches.join(labels, "node", "left").select("token", "node", "common", F.coalesce("component", "node").alias("component")),
        "placed_postings",
    )
    # Shingles that stand in the same texts, as those of a shared passage do, are looked at once and count as many.
    holders = ["nodes", *(f"holders{seed}" for seed in (0, 1))]
    mixed = (
        placed.groupBy("token")
        .agg(
            *(f("component").alias(f"{f.__name__}_c") for f in (F.min, F.max)),
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            F.max_by("node", F.struct("common", "node")).alias("hub"),
            F.count("*").alias("nodes"),
            *(F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"holders{seed}") for seed in (0, 1)),
        )
        .filter("min_c <> max_c")
        .groupBy(*holders)
        .agg(F.min(F.struct("token", "a", "b", "hub")).alias("first"), F.count("*").alias("shingles"))
    )
    mixed = written(mixed.select("first.*", "nodes", "shingles"), "mixed_tokens")
    held = placed.drop("common").join(mixed.filter("nodes > 2").select("token", "hub", "nodes", "shingles"), "token")
    few = held.filter(F.col("nodes") <= FEW).join(nodes, "node")
    x, y = (
        few.select("token", "shingles", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "component", "n", *sketch)))
        for k in "xy"
    )
    across = (
        x.join(y.drop("shingles"), "token")
        .filter((F.col("component_x") < F.col("component_y")) & _may_link("_x", "_y"))
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"), "shingles")
        .union(mixed.filter("nodes = 2").select("a", "b", "shingles"))
    )
    stars = written(held.filter(F.col("nodes") > FEW).select("hub", "node", "component").distinct(), "stars")
    # These pairs share a crowded shingle, and matches there are not counted: all of them are verified.
    crowd = _crowd_pairs(docs, stars, nodes, words).withColumn("shingles", F.lit(1 << 31))
    across = across.union(crowd).groupBy("a", "b").agg(F.sum("shingles").alias("matches"))
    _, more = _verified(docs, across, nodes, words, known=checked)
    labels = components(labels.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = grouped.join(least, "component").select("node", "component_id")
    return profiles.join(member, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with one document of each group of near duplicates: that with the least doc_id."""
    groups = written(near_duplicates(docs), "near_duplicates")
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti")
