"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms: its words, and the first letters of its words, which stand for their
stems. Besides a weight, every term has a short vector, and the product of two terms' vectors is the
weight of their meeting in one document, so a pair can count for more (or less) than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import at_most
from .text_blocks import LOWER, Block, blocks, prefix_hashes, span_hashes, word_spans

#: Labelled documents learnt from at most; more are thinned out by a hash of the doc_id.
LEARNT_DOCUMENTS = 16_000
#: Slots for hashed terms, and how many of the most telling terms the model keeps.
SLOT_BITS = 20
TERMS = 2_048
#: Lengths in bytes of the word beginnings that count as terms.
STEMS = (4, 5, 6)
FACTORS = 4
EPOCHS = 60
RATE = 0.05
DECAY = 1e-4


def term_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text number of every term of the block, repeats included."""
    starts, ends, rows = word_spans(block)
    sums = prefix_hashes(LOWER[block.data])
    shift = np.uint64(64 - SLOT_BITS)
    slots = [span_hashes(sums, starts, ends) >> shift]
    # A beginning gets slots of its own, apart from those of whole words.
    slots += [(span_hashes(sums, starts, np.minimum(starts + n, ends)) * np.uint64(2 * n + 1)) >> shift for n in STEMS]
    return np.concatenate(slots).astype(np.int64), np.tile(rows, 1 + len(STEMS))


class FactorizationMachine:
    """Logistic factorization machine over sets of terms."""

    def __init__(self, slots: np.ndarray):
        self.index = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        self.index[slots] = np.arange(len(slots))
        self.bias = 0.0
        self.weights = np.zeros(len(slots))
        self.vectors = np.random.default_rng(1).normal(0, 0.01, (len(slots), FACTORS))

    def sets(self, slots: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct known terms of every row, as (row, term) pairs."""
        terms = self.index[slots]
        known = terms >= 0
        pairs = np.unique(rows[known].astype(np.int64) * len(self.weights) + terms[known])
        return pairs // max(len(self.weights), 1), pairs % max(len(self.weights), 1)

    def _margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(rows, self.vectors[terms, f], n) for f in range(FACTORS)], axis=1)
        squares = np.bincount(rows, (self.vectors[terms] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(rows, self.weights[terms], n) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for rows 0 to n - 1."""
        return 1 / (1 + np.exp(-np.clip(self._margins(rows, terms, n)[0], -30, 30)))

    def fit(self, rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> None:
        """Full-batch Adam on the log loss; `rows` and `terms` as from `sets`."""
        n, size = len(labels), len(self.weights)
        flat = np.concatenate(([self.bias], self.weights, self.vectors.ravel()))
        first, second = np.zeros_like(flat), np.zeros_like(flat)
        for step in range(1, EPOCHS + 1):
            self.bias, self.weights, self.vectors = flat[0], flat[1 : size + 1], flat[size + 1 :].reshape(size, FACTORS)
            margins, sums = self._margins(rows, terms, n)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) / n
            weight = np.bincount(terms, error[rows], size)
            vector = np.stack(
                [np.bincount(terms, error[rows] * (sums[rows, f] - self.vectors[terms, f]), size) for f in range(FACTORS)], axis=1
            )
            slope = np.concatenate(([error.sum()], weight, vector.ravel())) + DECAY * flat / n * len(labels) ** 0.5
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            flat = flat - 4 * RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.bias, self.weights, self.vectors = flat[0], flat[1 : size + 1], flat[size + 1 :].reshape(size, FACTORS)


def learn_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """A model of `labelled` (doc_id, text, label), from LEARNT_DOCUMENTS rows at most."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                slots, rows = term_slots(block)
                pairs = np.unique(rows * (1 << SLOT_BITS) + slots)
                ends = np.searchsorted(pairs, np.arange(len(block) + 1) << SLOT_BITS)
                terms = pa.array((pairs & (1 << SLOT_BITS) - 1).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first, len(block)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms)],
                    ["label", "terms"],
                )

    rows = labelled.filter("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    sample = at_most(rows, LEARNT_DOCUMENTS, "doc_id").select("text", "label").mapInArrow(extract, "label int, terms array<int>")
    table = sample.toArrow().combine_chunks()
    labels = table["label"].to_numpy().astype(np.float64)
    lists = table["terms"].combine_chunks()
    if not len(labels):
        return FactorizationMachine(np.zeros(0, np.int64))
    slots = lists.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy())
    held = np.bincount(slots, minlength=1 << SLOT_BITS)
    toxic = np.bincount(slots, labels[owner], 1 << SLOT_BITS)
    share = labels.mean()
    telling = np.where(held > 2, (toxic - held * share) ** 2 / np.maximum(held * share * (1 - share), 1e-9), 0)
    model = FactorizationMachine(np.sort(np.argsort(-telling, kind="stable")[:TERMS]))
    model.fit(*model.sets(slots, owner), labels)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs` (doc_id, text, ...).

    `score` is the probability of label 1, `predicted` is 1 from 0.5 up. Null and empty texts have no terms
    and get the score of such a document. Repeated rows come out as often as they went in, an empty table
    gives an empty result, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = model.scores(*model.sets(*term_slots(block)), len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int"
    )
