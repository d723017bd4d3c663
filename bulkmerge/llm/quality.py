"""Document quality without labels: rules of thumb vote, a label model weighs them, a scorer learns from it.

Several heuristic labellers each call a document good or bad, or abstain. Expectation-maximisation over the
vote patterns of all documents estimates how accurate each labeller is. The posterior labels then train a
linear scorer over hashed words and word shapes, which also judges documents on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import at_most
from .text_blocks import LOWER, Block, blocks, mix, prefix_hashes, span_hashes, word_spans

#: Votes of the labellers.
BAD, GOOD, ABSTAIN = 0, 1, 2
#: For every labeller: the measure it looks at, and from where on it votes bad and good. A measure between both
#: bounds, or of a text of fewer than LEAST_WORDS words, is an abstention.
LABELLERS = {
    "repeats": (0.20, 0.05),  # words equal to the word before
    "sameness": (0.60, 0.30),  # distinct words missing from those usual for the length
    "shouting": (0.50, 0.10),  # capitals among letters
    "symbols": (0.08, 0.04),  # marks other than sentence punctuation among characters
    "cells": (0.20, 0.02),  # words that are a lone table border
    "broken": (0.30, 0.10),  # words that end in a mark other than sentence punctuation
}
LEAST_WORDS = 8
#: Bounds of a labeller's accuracy about bad and about good documents: each knows a part of the defects, and
#: hardly ever objects to a good document.
ACCURACY = {BAD: (0.05, 0.9), GOOD: (0.995, 0.9999)}

#: Documents that the scorer learns from at most, and its hashed features.
LEARNT_DOCUMENTS = 6_000
SLOT_BITS = 14
EPOCHS = 80

_LETTER, _CAPITAL, _DIGIT, _STOP, _MARK = (np.zeros(256, dtype=bool) for _ in range(5))
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_STOP[[ord(c) for c in ".,;:?!'\"()-"]] = True
_MARK[33:127] = True
_MARK &= ~(_LETTER | _DIGIT | _STOP)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _per_text(block: Block, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[block.offsets[1:]] - sums[block.offsets[:-1]]


class Words:
    """Words of a block with their hashes and shapes."""

    def __init__(self, block: Block):
        data, self.n = block.data, len(block)
        self.starts, self.ends, self.rows = word_spans(block)
        self.hashes = span_hashes(prefix_hashes(LOWER[data]), self.starts, self.ends)
        self.counts = np.bincount(self.rows, minlength=self.n)
        self.same = np.zeros(len(self.rows), dtype=bool)
        self.same[1:] = (self.hashes[1:] == self.hashes[:-1]) & (self.rows[1:] == self.rows[:-1])
        last = data[self.ends - 1]
        before = data[np.maximum(self.ends - 2, self.starts)]
        length = self.ends - self.starts
        self.marked = _MARK[last] | ((last == 33) & (before == 33))
        self.border = (length == 1) & _MARK[last]
        capital = _CAPITAL[data[self.starts]]
        shouted = capital & _CAPITAL[data[np.minimum(self.starts + 1, self.ends - 1)]] & (length > 1)
        flags = (self.same, self.marked, self.border, capital, shouted, _STOP[last], _DIGIT[last])
        self.shapes = sum(flag.astype(np.int64) << i for i, flag in enumerate(flags)) << 3 | np.minimum(length // 3, 7)

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many words of each text have the flag."""
        return np.bincount(self.rows[flags], minlength=self.n)

    def slots(self) -> np.ndarray:
        """Two features a word: the word itself, and its shape with that of the word before."""
        before = np.concatenate(([0], self.shapes[:-1]))
        before[np.searchsorted(self.rows, np.flatnonzero(self.counts))] = 0
        shift = np.uint64(64 - SLOT_BITS)
        shapes = mix((self.shapes << 10 | before).astype(np.uint64) + np.uint64(1))
        return np.concatenate((self.hashes >> shift, shapes >> shift)).astype(np.int64)


def votes(block: Block, words: Words) -> np.ndarray:
    """One row of votes per text, in the order of LABELLERS."""
    order = np.lexsort((words.hashes, words.rows))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (words.rows[order][1:] == words.rows[order][:-1])
    distinct = words.counts - np.bincount(words.rows[order][again], minlength=words.n)
    usual = np.minimum(words.counts, 6 * words.counts**0.6)  # vocabularies grow more slowly than texts
    sizes = np.diff(block.offsets)
    measures = (
        _share(words.total(words.same), words.counts),
        1 - _share(distinct, usual),
        _share(_per_text(block, _CAPITAL[block.data]), _per_text(block, _LETTER[block.data])),
        _share(_per_text(block, _MARK[block.data]), sizes),
        _share(words.total(words.border), words.counts),
        _share(words.total(words.marked), words.counts),
    )
    table = np.full((words.n, len(LABELLERS)), ABSTAIN)
    for column, (measure, (bad, good)) in enumerate(zip(measures, LABELLERS.values())):
        table[measure <= good, column] = GOOD
        table[measure >= bad, column] = BAD
    table[words.counts < LEAST_WORDS] = ABSTAIN
    return table


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For every vote pattern (row) the posterior probability that such a document is good.

    Expectation-maximisation over the class share and each labeller's accuracy in either class. Every
    labeller knows one defect, so it starts as nearly always right about good documents and right about a third
    of the bad ones. An abstention says nothing.
    """
    good = np.full(len(patterns), 0.5)
    right, share = np.empty((2, patterns.shape[1])), 0.7
    right[BAD], right[GOOD] = 0.3, 0.98
    for _ in range(rounds):
        likely = np.tile(np.log([1 - share, share]), (len(patterns), 1))
        for label in (BAD, GOOD):
            likely[:, label] += np.where(patterns == label, np.log(right[label]), 0).sum(axis=1)
            likely[:, label] += np.where(patterns == 1 - label, np.log(1 - right[label]), 0).sum(axis=1)
        good = 1 / (1 + np.exp(np.clip(likely[:, BAD] - likely[:, GOOD], -50, 50)))
        share = float(np.clip((good * counts).sum() / max(counts.sum(), 1), 0.01, 0.99))
        for label, weight in ((BAD, (1 - good) * counts), (GOOD, good * counts)):
            agree = (weight[:, None] * (patterns == label)).sum(axis=0) + 1
            against = (weight[:, None] * (patterns == 1 - label)).sum(axis=0) + 1
            right[label] = np.clip(agree / (agree + against), *ACCURACY[label])
    return good


class LinearScorer:
    """Logistic model over the mean of hashed feature weights."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 << SLOT_BITS) + 1)

    def scores(self, slots: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of the texts 0 to n - 1 is good."""
        total = np.bincount(rows, self.weights[slots], n) / np.maximum(np.bincount(rows, minlength=n), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.weights[-1], -30, 30)))

    def fit(self, slots: np.ndarray, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the log loss; feature `slots[i]` stands `counts[i]` times in text `rows[i]`."""
        n = len(labels)
        value = counts / np.maximum(np.bincount(rows, counts, n), 1)[rows]
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, EPOCHS + 1):
            margin = np.bincount(rows, self.weights[slots] * value, n) + self.weights[-1]
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
            slope = np.append(np.bincount(slots, error[rows] * value, 1 << SLOT_BITS), error.sum())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            self.weights -= 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)


def _voted(docs: DataFrame) -> DataFrame:
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                patterns, counts = np.unique(votes(block, Words(block)), axis=0, return_counts=True)
                yield pa.record_batch({"votes": pa.array(patterns.tolist(), pa.list_(pa.int32())), "documents": counts.astype(np.int64)})

    return docs.select("text").mapInArrow(vote, "votes array<int>, documents long").groupBy("votes").agg(F.sum("documents").alias("documents"))


def learn_quality(docs: DataFrame) -> LinearScorer:
    """A scorer for documents like `docs` (doc_id, text, ...).

    Votes are counted over all documents; the scorer is fitted on LEARNT_DOCUMENTS of them at most.
    """
    scorer = LinearScorer()
    table = _voted(docs).toArrow()  # one row per pattern, of which there are 3 to the number of labellers at most
    if not table.num_rows:
        return scorer
    patterns = np.array(table["votes"].to_pylist())
    posterior = label_model(patterns, table["documents"].to_numpy())
    label = {tuple(p): float(g) for p, g in zip(patterns.tolist(), posterior)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                words = Words(block)
                pairs, counts = np.unique(np.tile(words.rows, 2) << SLOT_BITS | words.slots(), return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) << SLOT_BITS), pa.int32())
                slots = pa.array((pairs & (1 << SLOT_BITS) - 1).astype(np.int32))
                good = pa.array([label.get(tuple(v), 0.5) for v in votes(block, words).tolist()], pa.float64())
                yield pa.record_batch(
                    {"good": good, "slots": pa.ListArray.from_arrays(ends, slots), "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))}
                )

    sample = at_most(docs.select("doc_id", "text"), LEARNT_DOCUMENTS, "doc_id")
    found = sample.select("text").mapInArrow(extract, "good double, slots array<int>, counts array<int>").toArrow().combine_chunks()
    slots, counts = found["slots"].combine_chunks(), found["counts"].combine_chunks()
    rows = np.repeat(np.arange(found.num_rows), slots.value_lengths().to_numpy())
    scorer.fit(slots.flatten().to_numpy(), rows, counts.flatten().to_numpy(), found["good"].to_numpy())
    return scorer


def score_quality(docs: DataFrame, scorer: LinearScorer | None = None) -> DataFrame:
    """(doc_id, score, keep) for every row of `docs` (doc_id, text, ...); `keep` from a score of 0.5 up.

    Without a scorer it is learnt from `docs`. A text without words gets score 0; null texts are such. Repeated
    rows come out as often as they went in, an empty table gives an empty result, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer or learn_quality(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = Words(block)
                scores = np.where(words.counts > 0, shared.value.scores(words.slots(), np.tile(words.rows, 2), words.n), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(scores), pa.array(scores >= 0.5)], ["doc_id", "score", "keep"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, keep boolean")


def good_documents(docs: DataFrame, scorer: LinearScorer | None = None) -> DataFrame:
    """The rows of `docs` that `score_quality` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer or learn_quality(docs))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for block in blocks(batch.column(at)):
                words = Words(block)
                scores = shared.value.scores(words.slots(), np.tile(words.rows, 2), words.n)
                good.append((words.counts > 0) & (scores >= 0.5))
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
