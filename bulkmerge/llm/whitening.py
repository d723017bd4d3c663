"""Embeddings along their main directions, each scaled to unit variance.

The covariances come from variances alone: Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b). Every task adds up exact squares
of the centred entries of each dimension, and of the sum of each two dimensions; Spark adds the tasks' totals, and only
that one matrix, whose size depends on the number of dimensions, is solved for its eigenvectors on the driver.
Entries are whole numbers, so no sum is rounded however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

#: An entry c counts as floor(c * SCALE) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries of this size or more count as not finite.
LARGEST = 2.0**32
#: Directions to keep.
COMPONENTS = 8
#: Vectors whose squares are added at once.
ROWS = 4096


@dataclass
class Whitening:
    """What was learnt from `n` vectors: the nearest whole means, what the entries exceed them by in total, and the
    directions (one in each column) with their variances, the greatest first. `trace` is the variance in all."""

    n: int
    centre: np.ndarray
    excess: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float


def usable(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has no null or non-finite entry and the most frequent length (of several, the greatest)."""
    whole = embeddings.filter(
        F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    )
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size(column) == (length["length"] if length else 0))


def _entries(vectors: pa.Array) -> Iterator[np.ndarray]:
    """The vectors as matrices of whole numbers, at most ROWS vectors each."""
    for first in range(0, len(vectors), ROWS):
        part = vectors.slice(first, ROWS)
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield np.floor(values * SCALE).astype(np.int64).reshape(len(part), -1) + OFFSET


def _roomy(values: np.ndarray, terms: int) -> np.ndarray:
    """The values in a type that holds `terms` squares of the sum of two of them without overflow."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest * largest * terms < 2**63 else values.astype(object)


def _totals(vectors: DataFrame, add: callable) -> dict[tuple[int, int], int]:
    """Totals by (i, j) over all vectors; `add` yields i and the totals for j = i, i + 1, ... of one matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for entries in _entries(batch.column(0)):
                for i, values in add(entries):
                    sums[i] = sums.get(i, 0) + values.astype(object)
        for i, values in sums.items():
            yield pa.record_batch(
                {
                    "i": pa.array([i] * len(values), pa.int32()),
                    "j": pa.array(range(i, i + len(values)), pa.int32()),
                    "total": pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0)),
                }
            )

    added = vectors.mapInArrow(partial, "i int, j int, total decimal(38, 0)").groupBy("i", "j").agg(F.sum("total"))
    return {(i, j): int(total) for i, j, total in added.collect()}


def learn_whitening(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The main directions of the vectors of `embeddings`, which `usable` returned."""
    vectors = embeddings.select(column)
    sums = _totals(vectors, lambda entries: [(0, np.append(entries.sum(axis=0), len(entries)))])
    if not sums:
        return Whitening(0, *(np.zeros(0, np.int64),) * 2, np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(sums) - 1
    n = sums[0, size]
    centre = np.array([(2 * sums[0, j] + n) // (2 * n) for j in range(size)], dtype=np.int64)
    excess = [sums[0, j] - n * int(centre[j]) for j in range(size)]

    def squares(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        centred = _roomy(entries - centre, len(entries))
        for i in range(size):
            together = centred[:, i:] + centred[:, i : i + 1]
            together[:, 0] = centred[:, i]
            yield i, (together * together).sum(axis=0)

    squared = _totals(vectors, squares)
    # n * n times each variance, as exact whole numbers.
    alone = [n * squared[i, i] - excess[i] ** 2 for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = alone[i] / n**2
        for j in range(i + 1, size):
            together = n * squared[i, j] - (excess[i] + excess[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - alone[i] - alone[j]) / (2 * n**2)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    # Either sign is right; the largest entry is made positive so that reruns agree.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(directions.shape[1])])
    return Whitening(n, centre, np.array(excess, dtype=np.int64), directions, variances, sum(alone) / n**2)


def whiten(embeddings: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) for every vector of `embeddings`, which have the length that the model learnt.

    `whitened` has one entry for each direction, null where the vectors do not vary. `deviation` is the squared
    distance from the mean of the vectors that the model saw, times the square of their number, exactly (null beyond
    38 digits).
    """
    varies = model.variances > model.trace * 1e-14
    scale = np.where(varies, np.sqrt(np.where(varies, model.variances, 1)), np.nan)
    mean = model.excess / max(model.n, 1)
    constant = sum(int(x) ** 2 for x in model.excess)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for entries in _entries(batch.column(1)):
                centred = entries - model.centre
                exact = _roomy(centred, max(len(model.centre), 1))
                squares = (exact * exact).sum(axis=1)
                crossed = (exact.astype(object) if model.n > 2**28 else exact) @ model.excess
                deviations = [model.n**2 * int(s) - 2 * model.n * int(c) + constant for s, c in zip(squares, crossed)]
                deviations = [Decimal(d) if d < 10**38 else None for d in deviations]
                values = ((centred - mean) @ model.directions / scale).ravel()
                ends = np.arange(len(entries) + 1, dtype=np.int32) * len(scale)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(entries)),
                        pa.array(deviations, pa.decimal128(38, 0)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(values, from_pandas=True)),
                    ],
                    [key, "deviation", "whitened"],
                )
                first += len(entries)

    kind = embeddings.schema[key].dataType.simpleString()
    return embeddings.select(key, column).mapInArrow(
        apply, f"`{key}` {kind}, deviation decimal(38, 0), whitened array<double>"
    )


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of the whitened vectors is from the identity: its largest difference in any entry."""
    entry = lambda i: F.col("whitened")[i]
    error = [
        F.abs(F.covar_pop(entry(i), entry(j)) - (1.0 if i == j else 0.0))
        for i in range(components)
        for j in range(i, components)
    ]
    found = whitened.agg(*error).first() if error else ()
    return max((x for x in found if x is not None), default=None)


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and direction.

    Takes `embeddings` (vec_id, embedding, ...) and learns from all usable vectors: rows whose vector is null, holds
    null or non-finite entries or has another length than most are left out. There are as many components as
    dimensions, at most `components`; one along which the vectors do not vary has a null `whitened`, as for a
    single vector. Repeated rows count and come out as often as they went in; an empty table gives an empty result;
    other columns are ignored.
    """
    vectors = usable(embeddings.select("vec_id", "embedding"))
    model = learn_whitening(vectors, components=components)
    whitened = written(whiten(vectors, model), "whitened")
    error = identity_error(whitened, len(model.variances))
    explained = F.array(*(F.lit(float(v / model.trace) if model.trace else None).cast("double") for v in model.variances))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
