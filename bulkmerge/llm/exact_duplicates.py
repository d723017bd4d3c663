"""Groups of equal texts, through an extendible-hash index of the texts that recur.

Texts are equal when they are identical after lower-casing A-Z. Every text gets a 64-bit key. Keys
that occur more than once are indexed: a directory over the leading key bits doubles until no bucket
is overfull, every bucket belongs to one task, and that task chains the different texts of a key by
comparing their bytes. Copies are folded where they are read, so a text that makes up a third of the
table reaches its bucket once per reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_or_shuffled, written
from .text_blocks import binary

#: Bytes of text that a bucket may receive before it is split, and the most directory bits.
BUCKET_BYTES = 16 << 20
DIRECTORY_BITS = 20
#: Bytes of text a task holds before it hands its folded copies on.
FOLDED_BYTES = 32 << 20

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _keyed(text: bytes, key_bits: int) -> tuple[int, str, bytes]:
    """Key, SHA-256 and bytes of the lower-cased text; only the leading `key_bits` of the key vary."""
    text = text.lower()  # of bytes: A-Z only
    digest = hashlib.sha256(text)
    key = int.from_bytes(digest.digest()[:8], "big") >> (64 - key_bits) << (64 - key_bits)
    return key - (key >> 63 << 64), digest.hexdigest(), text


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every finest directory slot, given what falls into each, after splitting overfull buckets.

    The directory starts with one bucket. While a bucket as deep as the directory is overfull, the directory
    doubles and such buckets are halved. One finest slot is never split. The number of slots is a power of two.
    """
    directory = np.zeros(1, dtype=np.int64)
    full = sizes.sum(keepdims=True) > capacity
    while full.any() and len(directory) < len(sizes):
        directory, full = np.repeat(directory, 2), np.repeat(full, 2)
        upper = np.flatnonzero(full)[1::2]  # both halves of an overfull bucket are marked
        directory[upper] = directory.max() + 1 + np.arange(len(upper))
        full &= sizes.reshape(len(directory), -1).sum(axis=1) > capacity
    return np.repeat(directory, len(sizes) // len(directory))


def text_keys(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """(doc_id, key, text_sha256, size, reader) for every row; `reader` is the number of the task that read it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            found = [_keyed(text.as_py(), key_bits)[:2] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([k for k, _ in found], pa.int64()),
                    pa.array([s for _, s in found], pa.string()),
                    pc.binary_length(texts),
                ],
                ["doc_id", "key", "text_sha256", "size"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        keys, "doc_id long, key long, text_sha256 string, size long"
    ).withColumn("reader", F.spark_partition_id())


_FOLDED = "bucket int, key long, text_sha256 string, text binary, keep_id long, copies long"
_CHAINED = "key long, chain int, text_sha256 string, keep_id long, copies long"


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch({name: pa.array(c, types[kind]) for (name, kind), c in zip(fields, columns)})


def _greater(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _where_equal(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """A semi or anti join of `left` on all columns of `right`, in which null equals null."""
    names = {c: f"_equal_{c}" for c in right.columns}
    condition = F.lit(True)
    for name, other in names.items():
        condition &= left[name].eqNullSafe(F.col(other))
    return left.join(small_or_shuffled(right.withColumnsRenamed(names)), condition, how)


def _index(docs: DataFrame, repeated: DataFrame, ids: DataFrame, key_bits: int, capacity: int) -> DataFrame:
    """The chains of the `repeated` keys (key, size), from the texts of the documents in `ids`."""
    total = repeated.agg(F.sum("size")).first()[0] or 0
    bits = min(DIRECTORY_BITS, (total // capacity).bit_length() + 2)
    slots = np.zeros(1 << bits, dtype=np.int64)
    slot = F.shiftrightunsigned("key", 64 - bits)
    for row in repeated.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).collect():
        slots[row["slot"]] = row["size"]
    buckets = grow_directory(slots, capacity)
    # Only buckets that receive something get a task.
    buckets = np.unique(np.where(slots > 0, buckets, buckets[slots.argmax()]), return_inverse=True)[1]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        size = 0
        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), binary(batch.column(1))):
                key, digest, text = _keyed(raw.as_py(), key_bits)
                entry = held.get((key, text))
                if entry:
                    entry[1:] = _greater(entry[1], doc_id), entry[2] + 1
                else:
                    held[key, text] = [digest, doc_id, 1]
                    size += len(text)
            if size > FOLDED_BYTES:
                yield from flush(held)
                held, size = {}, 0
        yield from flush(held)

    def flush(held: dict[tuple, list]) -> Iterator[pa.RecordBatch]:
        rows = [
            (int(buckets[(key % 2**64) >> (64 - bits)]), key, digest, text, keep, copies)
            for (key, text), (digest, keep, copies) in held.items()
        ]
        for at in range(0, len(rows), 1000):
            yield _rows(rows[at : at + 1000], _FOLDED)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts = None, {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != current:
                    done += [(current, i, *entry) for i, entry in enumerate(texts.values())]
                    current, texts = row["key"], {}
                entry = texts.setdefault(row["text"], [row["text_sha256"], None, 0])  # equal bytes only
                entry[1:] = _greater(entry[1], row["keep_id"]), entry[2] + row["copies"]
            yield _rows(done, _CHAINED)
        yield _rows([(current, i, *entry) for i, entry in enumerate(texts.values())], _CHAINED)

    return (
        _where_equal(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids, "left_semi")
        .mapInArrow(fold, _FOLDED)
        .repartitionById(int(buckets.max()) + 1, "bucket")
        .sortWithinPartitions("key")
        .drop("bucket")
        .mapInArrow(chain, _CHAINED)
    )


def exact_duplicates(docs: DataFrame, key_bits: int = 64, capacity: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs` (doc_id, text, ...).

    Of equal texts the row with the greatest doc_id is kept; of repeated rows with that doc_id, one.
    A null text counts as empty, a null doc_id as less than any other; rows without one count as copies too. An empty table gives an empty
    result; other columns are ignored. `text_sha256` is that of the lower-cased text in UTF-8.
    """
    entries = written(text_keys(docs, key_bits), "text_keys")
    # A task sends each of its texts once, however many copies it reads; a byte more gives empty texts a size.
    read = entries.groupBy("key", "reader").agg(F.count("*").alias("rows"), (F.max("size") + 1).alias("size"))
    sent = read.groupBy("key").agg(F.sum("rows").alias("rows"), F.sum("size").alias("size"))
    repeated = written(sent.filter("rows > 1").select("key", "size"), "repeated_keys")
    ids = entries.join(small_or_shuffled(repeated.select("key")), "key", "left_semi").select("doc_id").distinct()
    index = written(_index(docs, repeated, ids, key_bits, capacity), "text_index")
    rows = entries.groupBy("doc_id", "key", "text_sha256").agg(F.count("*").alias("rows"))
    found = small_or_shuffled(index.select("key", "text_sha256", "keep_id", "copies"))
    return (
        rows.join(found, ["key", "text_sha256"], "left")
        .withColumn("keep_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("copies", "rows").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns."""
    found = written(exact_duplicates(docs), "exact_duplicates")
    dropped = found.filter("not kept").select("doc_id").distinct()
    clean = _where_equal(docs, dropped, "left_anti")
    # A doc_id that several rows share can be dropped for one of them and kept for another.
    kept = found.filter("kept").select("doc_id", F.col("text_sha256").alias("_digest"))
    both = written(_where_equal(kept, dropped, "left_semi"), "shared_ids")
    if both.isEmpty():
        return clean
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), A_TO_Z, A_TO_Z.lower()), 256)
    shared = _where_equal(docs, both.select("doc_id").distinct(), "left_semi").withColumn("_digest", digest)
    shared = (
        _where_equal(shared, both, "left_semi")
        .withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id", "_digest").orderBy(F.col("doc_id"))))
        .filter("_nth = 1")
    )
    return clean.unionByName(shared.select(docs.columns))
