"""Finds benchmark passages in documents, up to a budget of edits.

By the q-gram lemma, a passage of n characters that occurs with e edits shares at least n - q + 1 - e q
of its q-grams with the place where it occurs, all on nearly one diagonal (place in the document minus
place in the passage). Shared q-grams are counted in overlapping diagonal bands; bands that reach the
bound are verified by an alignment banded to the budget.

Texts are compared lower-cased (A-Z), with every run of ASCII white space and punctuation as one space.
Characters outside ASCII count as their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import small_or_shuffled, written
from .text_blocks import Block, binary, blocks

#: Length of the grams: eight bytes are one machine word, so they are compared exactly.
Q = 8
#: Edits allowed per character of a passage.
EDITS = 0.05
#: Shorter passages identify nothing and are left out.
LEAST_LENGTH = 32
#: Bytes of passages sought in one scan of the documents; a longer benchmark takes more scans.
SCAN_BYTES = 1 << 20
#: Where a passage occurs within its budget, some run of RUN places begins at least RUN_SHARED known grams.
RUN, RUN_SHARED = 48, 18

_FORM = np.arange(256, dtype=np.uint8)
_FORM[:128] = [c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() else 32 for c in range(128)]
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "doc_id long, item_id long, start int, end int, edits int, shared_grams int"


def _normalised(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The compared form of a text and the place of each of its bytes in the original."""
    form = _FORM[data]
    keep = form != 32
    keep[1:] |= keep[:-1]  # the first of several spaces stays
    at = np.flatnonzero(keep)
    return form[at], at


def _grams(form: np.ndarray) -> np.ndarray:
    if len(form) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(form) - Q + 1,), dtype="<u8", buffer=np.ascontiguousarray(form), strides=(1,)).copy()


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS):
        forms = [(i, _normalised(np.frombuffer((t or "").encode(), np.uint8))[0]) for i, t in items]
        self.items = [(i, f[f[:1].tobytes() == b" " :]) for i, f in forms]
        self.items = [(i, f[: len(f) - (f[-1:].tobytes() == b" ")]) for i, f in self.items]
        self.items = [(i, f) for i, f in self.items if len(f) >= LEAST_LENGTH]
        self.sizes = np.array([len(f) for _, f in self.items], dtype=np.int64)
        self.budgets = np.floor(self.sizes * edits).astype(np.int64)
        self.bounds = self.sizes - Q + 1 - self.budgets * Q
        self.widths = 2 * self.budgets + 1
        grams = [_grams(f) for _, f in self.items]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else owner
        order = np.argsort(every, kind="stable")
        self.grams, self.owner, self.place = every[order], owner[order], place[order]
        self.known = np.zeros(1 << 21, dtype=bool)
        self.known[(every * _SPREAD) >> np.uint64(43)] = True

    def find(self, block: Block) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(text number, passage number, start, end, edits, shared grams), places in bytes of the text."""
        form, at = _normalised(block.data)
        if len(form) < Q or not self.items:
            return
        grams = _grams(form)
        hit = self.known[(grams * _SPREAD) >> np.uint64(43)]
        sums = np.concatenate(([0], np.cumsum(hit)))
        run = min(RUN, int(self.sizes.min()) - Q + 1, len(hit))
        dense = sums[run:] - sums[:-run] >= min(RUN_SHARED, max(1, run * RUN_SHARED // RUN))
        if not dense.any():
            return
        # Around dense runs, all shared grams within reach of the longest passage count.
        reach = int(self.sizes.max() + self.budgets.max())
        edges = np.zeros(len(form) + 1, dtype=np.int64)
        begin = np.flatnonzero(dense)
        np.add.at(edges, np.maximum(begin - reach, 0), 1)
        np.add.at(edges, np.minimum(begin + run + reach, len(form)), -1)
        places = np.flatnonzero(hit & (np.cumsum(edges)[: len(hit)] > 0))
        low = np.searchsorted(self.grams, grams[places], side="left")
        times = np.searchsorted(self.grams, grams[places], side="right") - low
        places = np.repeat(places, times)
        entry = np.arange(len(places)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        owner, place = self.owner[entry], self.place[entry]
        band = (places - place + reach) // self.widths[owner]
        # Bands overlap by half, so that a diagonal and all within the budget of it share one.
        packed = np.concatenate((owner * (1 << 40) + band, owner * (1 << 40) + np.maximum(band - 1, 0)))
        bands, shared = np.unique(packed, return_counts=True)
        good = np.flatnonzero(shared >= self.bounds[bands >> 40])
        borders = np.searchsorted(at, block.offsets)
        best: dict[tuple[int, int, int], tuple] = {}
        for code, count in zip(bands[good].tolist(), shared[good].tolist()):
            item, number = code >> 40, code & (1 << 40) - 1
            width, size, budget = int(self.widths[item]), int(self.sizes[item]), int(self.budgets[item])
            first = number * width - reach
            row = int(np.searchsorted(borders, first + width + size // 2, side="right")) - 1
            for text in {max(row - 1, 0), min(row, len(block) - 1), min(row + 1, len(block) - 1)}:
                start = max(first - budget, int(borders[text]))
                stop = min(first + 2 * width + size + budget, int(borders[text + 1]))
                if stop - start < size - budget:
                    continue
                found = align(self.items[item][1], form[start:stop], budget)
                if found:
                    edits, begin_at, end_at = found
                    key = text, item, (start + end_at) // size
                    value = (edits, int(at[start + begin_at]), int(at[start + end_at - 1]) + 1, count)
                    best[key] = min(best.get(key, value), value)
        for (text, item, _), (edits, begin_at, end_at, count) in best.items():
            origin = int(block.offsets[text])
            yield text, item, begin_at - origin, end_at - origin, edits, count


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of `passage` in `region`, if within the budget.

    Any part of the region may stay outside. The region is little longer than the passage, as the
    diagonal band that leads here is narrow, so every row of the table is one band.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(passage)
    columns = np.arange(len(region) + 1)
    row, start = np.zeros(len(columns), dtype=np.int64), columns.copy()
    for i, letter in enumerate(passage, 1):
        over, origin = row + 1, start.copy()
        diagonal = row[:-1] + (region != letter)
        better = diagonal <= over[1:]
        over[1:] = np.where(better, diagonal, over[1:])
        origin[1:] = np.where(better, start[:-1], origin[1:])
        # A run of insertions starts at the last column whose value, less its place, is least.
        level = over - columns
        least = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == least, columns, 0))
        row, start = least + columns, origin[source]
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), int(start[end]), end


def _scans(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of about SCAN_BYTES, read one after the other."""
    part, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        part.append((row["item_id"], row["text"]))
        held += len(row["text"] or "")
        if held >= SCAN_BYTES:
            yield part
            part, held = [], 0
    yield part


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """(doc_id, item_id, start, end, edits, shared_grams) for every benchmark passage found in `docs`.

    `docs` needs doc_id and text, `benchmark` item_id and text. `start` and `end` are places in the
    document in characters. A passage counts as found if at most 5% of its characters are edited. Null
    and empty texts hold nothing, null or short passages occur nowhere, repeated rows are reported as
    often as they occur, and an empty table gives an empty result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for items in _scans(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value, edits)
            for batch in batches:
                ids, texts, rows = batch.column(0), binary(batch.column(1)), []
                for block in blocks(texts):
                    for text, item, start, end, changes, count in passages.find(block):
                        raw = texts[block.first + text].as_py()
                        begin = len(raw[:start].decode(errors="ignore"))
                        length = len(raw[start:end].decode(errors="ignore"))
                        doc_id = ids[block.first + text].as_py()
                        rows.append((doc_id, passages.items[item][0], begin, begin + length, changes, count))
                names = [x.split()[0] for x in _FOUND.split(", ")]
                kinds = [pa.int64()] * 2 + [pa.int32()] * 4
                columns = list(zip(*rows)) or [()] * 6
                yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

        part = docs.mapInArrow(search, _FOUND)
        found = part if found is None else found.union(part)
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The rows of `docs` in which no benchmark passage is found, with all their columns."""
    dirty = written(benchmark_passages(docs, benchmark, edits).select("doc_id").distinct(), "contaminated")
    return docs.join(small_or_shuffled(dirty), "doc_id", "left_anti")
