"""Language identification by cross-parsing.

For every language, labelled text is indexed by a suffix automaton. A text is then cut greedily into the
longest phrases that occur in that labelled text; the language that needs the fewest phrases wins. The
number of phrases per character estimates the cross-entropy of the text against the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sampling import fold

#: Labelled text that a language is learnt from: characters in all, documents, and characters of each.
LEARNT_CHARS, LEARNT_DOCUMENTS, LEARNT_EACH = 24_000, 60, 1_000
#: Letters told apart; rarer ones count as unknown. The first symbols are padding, a gap and unknown letters.
LETTERS = 60
PAD, GAP, UNKNOWN = 0, 1, 2
#: Texts are parsed in segments of this many characters, all segments of a block side by side.
SEGMENT = 256
BLOCK_CHARS = 1 << 20
RESTART = 1 << 30
UNDETERMINED = "und"


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Moves of the automaton that knows every substring of `symbols`, as one row per state.

    Where a phrase cannot go on, the move starts the next phrase and carries the mark RESTART.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    start = np.full(alphabet, RESTART, dtype=np.int32)
    for symbol, target in moves[0].items():
        start[symbol] = target | RESTART
    table = np.tile(start, (len(moves), 1))
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    table[:, PAD] = 0
    return table


class CrossParser:
    """Automata of all languages over one alphabet, from {language: labelled text}."""

    def __init__(self, learnt: dict[str, str]):
        self.languages = sorted(learnt)
        letters = Counter(c for text in learnt.values() for c in text.lower() if c.isalpha())
        self.symbol = np.full(1 << 16, GAP, dtype=np.uint8)
        for start in range(0, 1 << 16, 256):
            self.symbol[start : start + 256] = [UNKNOWN if chr(c).isalpha() else GAP for c in range(start, start + 256)]
        for i, (letter, _) in enumerate(letters.most_common(LETTERS)):
            if ord(letter) < 1 << 16:
                self.symbol[ord(letter)] = UNKNOWN + 1 + i
        self.alphabet = UNKNOWN + 1 + LETTERS
        self.tables = [
            suffix_automaton(self._symbols([learnt[x]])[0].tolist(), self.alphabet).ravel() for x in self.languages
        ]

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts on end, and the length of each text."""
        low = [text.lower() for text in texts]
        codes = np.frombuffer("".join(low).encode("utf-32-le", "replace"), dtype=np.uint32)
        symbols = self.symbol[np.minimum(codes, (1 << 16) - 1)]
        return symbols, np.array([len(text) for text in low], dtype=np.int64)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character of every text (row) in every language (column)."""
        symbols, lengths = self._symbols(texts)
        segments = np.maximum(-(-lengths // SEGMENT), 1)
        owner = np.repeat(np.arange(len(texts)), segments)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
        begin = (np.cumsum(lengths) - lengths)[owner] + nth * SEGMENT
        size = np.clip(lengths[owner] - nth * SEGMENT, 0, SEGMENT)
        order = np.argsort(-size, kind="stable")  # so that the segments still running come first
        begin, size, owner = begin[order], size[order], owner[order]
        running = np.searchsorted(-size, -np.arange(SEGMENT), side="left")
        costs = np.zeros((len(texts), len(self.languages)))
        states = np.zeros((len(self.tables), len(begin)), dtype=np.int64)
        restarts = np.ones_like(states)
        for step in range(SEGMENT):
            n = running[step]
            if not n:
                break
            symbol = symbols[begin[:n] + step]
            for table, state, restart in zip(self.tables, states, restarts):
                move = table[state[:n] * self.alphabet + symbol]
                restart[:n] += move >> 30
                state[:n] = move & (RESTART - 1)
        for i, restart in enumerate(restarts):
            costs[:, i] = np.bincount(owner, weights=restart, minlength=len(texts))
        return costs / np.maximum(lengths, 1)[:, None]


def labelled_text(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text for each language of `labelled` (text, lang)."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    rows = (
        labelled.filter("lang is not null and text is not null")
        .select("lang", F.substring("text", 1, LEARNT_EACH).alias("piece"), F.xxhash64("text").alias("order"))
        .distinct()
        .withColumn("place", place)
        .filter(F.col("place") <= LEARNT_DOCUMENTS)
        .collect()
    )
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["place"])):
        texts[row["lang"]] = (texts.get(row["lang"], "") + " " + row["piece"])[:LEARNT_CHARS]
    return texts


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text, ...), learnt from `labelled` (text, lang).

    `score` is 0 to 1: how many fewer phrases the winner needs than the next language. Of equal languages
    the first by name wins. A text that is null or has no letter is 'und' with score 0, and so is every
    text if nothing is labelled. Repeated rows come out as often as they went in; other columns are ignored.
    """
    learnt = labelled_text(labelled)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(learnt)
        for batch in batches:
            column = pc.fill_null(batch.column(1), "")
            lettered = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
            texts, names, scores, first = column.to_pylist(), [], [], 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= BLOCK_CHARS):
                    size += len(texts[last])
                    last += 1
                costs = parser.phrases(texts[first:last])
                for found, cost in zip(lettered[first:last], costs):
                    if not found or not learnt:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    names.append(parser.languages[int(cost.argmin())])
                    least, *others = np.sort(cost)
                    scores.append(float(1 - least / others[0]) if others else 1.0)
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        parse, "doc_id long, lang_pred string, score double"
    )
