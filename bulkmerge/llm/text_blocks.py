"""Vectorised access to the UTF-8 bytes of Arrow text columns: words, hashes and n-grams.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D), so word
boundaries never fall inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy temporaries take about 50 times this. A longer text is one block.
BLOCK_BYTES = 1 << 18

_U64 = np.uint64
_RANDOM = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U64) | _U64(1)
_BASE = _U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the longest length asked so far."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 1), base, dtype=_U64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= 4 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that close inputs get unrelated outputs."""
    x = values ^ (values >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


@dataclass
class Block:
    """Consecutive texts of a batch: `first` is the first row; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def binary(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts as large binary values; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    small = pa.types.is_string(texts.type) or pa.types.is_binary(texts.type)
    values = texts.cast(pa.binary()).cast(pa.large_binary()) if small else texts.cast(pa.large_binary())
    return pc.fill_null(values, b"") if values.null_count else values


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks of whole texts, each of at most `limit` bytes or one text."""
    values = binary(texts)
    if not len(values):
        return
    _, ends, content = values.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(values))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of the block."""
    inside = ~SPACE[block.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    borders = block.offsets[:-1]
    borders = borders[borders < len(inside)]
    before[borders] = False
    starts = np.flatnonzero(inside & ~before)
    # A word ends where the next byte is white space or belongs to the next text.
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[borders[borders > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(block.offsets, starts, side="right") - 1


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes from which `span_hashes` gets that of any span."""
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_RANDOM[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def word_hashes(block: Block, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, after lower-casing A-Z if asked."""
    starts, ends, rows = word_spans(block)
    return span_hashes(prefix_hashes(LOWER[block.data] if lower else block.data), starts, ends), rows


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `size` words.

    A text of fewer words gives its whole sequence as one; a text without words gives none.
    """
    words, rows = word_hashes(block)
    counts = np.bincount(rows, minlength=len(block))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    padded = np.concatenate((words, np.zeros(size, dtype=_U64)))
    combined = np.zeros(len(words), dtype=_U64)
    weight = _U64(1)
    for k in range(size):
        weight = _U64(int(weight) * 0xD6E8FEB86659FD93 & (2**64 - 1))
        combined += padded[k : k + len(words)] * weight
    combined = mix(combined)
    sets = []
    for row, count in enumerate(counts.tolist()):
        at = firsts[row]
        if count >= size:
            found = np.sort(combined[at : at + count - size + 1])
            fresh = np.empty(len(found), dtype=bool)
            fresh[0] = True
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            sets.append(found[fresh])
        elif count:
            short = words[at : at + count] * _power_table(_BASE, count + 1)[1 : count + 1]
            sets.append(mix(np.array([short.sum(dtype=_U64) + _U64(count)], dtype=_U64)))
        else:
            sets.append(words[:0])
    return sets
