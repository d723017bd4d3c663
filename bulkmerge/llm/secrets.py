"""Secret scans: fixed patterns, and a character convolutional network for what they miss.

Every token that could be a key (long, with a digit) is a candidate. The network reads its characters and
some of those before it. It learns from all labelled findings, in passes that tasks share and whose results
are averaged, and its threshold is the highest one that still
recalls a required share of the true findings set aside for calibration. Findings of the fixed
patterns always stay; the network adds to them.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import Span, joined, sha256
from .storage import written
from .text_blocks import Block, binary, blocks, word_spans

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_HEX = _DIGIT.copy()
_HEX[97:103] = True

#: Passes over all findings, and findings that one task learns from in each.
PASSES, TASK_FINDINGS = 25, 20_000
#: Share of true findings that the threshold must recall.
RECALL = 0.98
#: Characters read before and from the candidate on, size of a filter, and number of filters.
BEFORE, FROM, WIDTH, FILTERS = 16, 40, 5, 12
_CLASSES = 12


def _character_classes() -> np.ndarray:
    table = np.full(128, 11, dtype=np.int64)
    for number, members in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \t\r\n", ":=", "\"'`", "+/", "_-", ".,;")):
        table[[ord(c) for c in members]] = number
    return table


_CLASS = _character_classes()


def base_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns: by start, then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _suspects(block: Block) -> np.ndarray:
    """Texts of the block that may hold a finding or a candidate."""
    flagged = np.zeros(len(block), dtype=bool)
    starts, ends, rows = word_spans(block)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[block.data])))
    flagged[rows[(ends - starts >= 12) & (digits[ends] > digits[starts])]] = True
    # A run of 24 hex digits lies between two cuts, which are text borders and both sides of other bytes.
    other = np.flatnonzero(~_HEX[block.data])
    cuts = np.sort(np.concatenate((block.offsets, other, other + 1)))
    runs = cuts[:-1][np.diff(cuts) >= 24]
    flagged[np.searchsorted(block.offsets, runs, side="right") - 1] = True
    raw = block.data.tobytes()
    low = raw.lower()
    for text, word in [(low, w) for w in _WORDS] + [(raw, b"AKIA")]:
        at = text.find(word)
        while at >= 0:
            row = int(np.searchsorted(block.offsets, at, side="right")) - 1
            flagged[row] = True
            at = text.find(word, int(block.offsets[row + 1]))
    return np.flatnonzero(flagged)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of tokens that could be keys."""
    return [m.span() for m in CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0])]


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character classes around every span; places outside the text and after the span count as other."""
    rows = np.full((len(spans), BEFORE + FROM), _CLASSES - 1, dtype=np.int64)
    for row, (start, end) in zip(rows, spans):
        lead = max(start - BEFORE, 0)
        part = text[lead : min(end, start + FROM)].encode("ascii", "replace")
        at = BEFORE - (start - lead)
        row[at : at + len(part)] = _CLASS[np.frombuffer(part, np.uint8)]
    return rows


class CharacterNetwork:
    """One convolution over character classes, the strongest response of each filter, and a logistic unit."""

    def __init__(self) -> None:
        draw = np.random.default_rng(3)
        self.filters = draw.normal(0, 0.3, (WIDTH * _CLASSES, FILTERS))
        self.output = draw.normal(0, 0.3, FILTERS + 1)
        self.threshold = 1.1

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row and filter the strongest response and where it is."""
        total = np.zeros((len(rows), rows.shape[1] - WIDTH + 1, FILTERS))
        for k in range(WIDTH):
            total += self.filters[k * _CLASSES + rows[:, k : k + total.shape[1]]]
        return total.max(axis=1), total.argmax(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each candidate is a secret."""
        strongest = np.maximum(self._responses(rows)[0], 0)
        return 1 / (1 + np.exp(-np.clip(strongest @ self.output[:-1] + self.output[-1], -30, 30)))

    def descend(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float = 0.3) -> None:
        """One pass of gradient descent in small batches; `weights` are those of the labels 0 and 1."""
        draw = np.random.default_rng(5)
        for part in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 64)):
            strongest, where = self._responses(rows[part])
            active = np.maximum(strongest, 0)
            score = 1 / (1 + np.exp(-np.clip(active @ self.output[:-1] + self.output[-1], -30, 30)))
            error = (score - labels[part]) * weights[labels[part]] / len(part)
            back = error[:, None] * self.output[:-1] * (strongest > 0)
            self.output -= rate * np.append(active.T @ error, error.sum())
            for k in range(WIDTH):
                at = rows[part][np.arange(len(part))[:, None], where + k]
                np.add.at(self.filters, (k * _CLASSES + at, np.arange(FILTERS)[None, :]), -rate * back)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Block, dict[int, str]]]:
    """Every block with the texts that may hold something."""
    for batch in batches:
        texts = binary(batch.column(column))
        for block in blocks(texts):
            yield batch, block, {int(i): texts[block.first + int(i)].as_py().decode() for i in _suspects(block)}


_LABELLED = "features binary, label int, calibrate boolean"


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(features, label, calibrate) of all candidates: 1 where a fixed pattern finds a secret, else 0."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _texts(batches, 0):
            features, labels, held = [], [], []
            for text in texts.values():
                known, spans = base_spans(text), candidates(text)
                for row, (start, end) in zip(windows(text, spans), spans):
                    features.append(row.astype(np.uint8).tobytes())
                    labels.append(int(any(start < stop and begin < end for _, begin, stop in known)))
                    held.append(int(sha256(text[start:end])[:2], 16) % 4 == 0)
            columns = [pa.array(features, pa.binary()), pa.array(labels, pa.int32()), pa.array(held, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label", "calibrate"])

    return docs.select("text").mapInArrow(label, _LABELLED)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint8) for x in batch["features"].to_pylist()]).astype(np.int64)


def _one_pass(findings: DataFrame, model: CharacterNetwork, weights: np.ndarray) -> None:
    """Let every task improve `model` on its findings, and take the mean of what they learnt."""
    shared = findings.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = copy.deepcopy(shared.value), 0
        for batch in batches:
            if batch.num_rows:
                own.descend(_features(batch), batch["label"].to_numpy(), weights)
                seen += batch.num_rows
        if seen:
            yield pa.record_batch(
                {"filters": [own.filters.ravel().tolist()], "output": [own.output.tolist()], "seen": [seen]}
            )

    learnt = findings.mapInArrow(learn, "filters array<double>, output array<double>, seen long").collect()
    share = np.array([r["seen"] for r in learnt]) / sum(r["seen"] for r in learnt)
    model.filters = (share @ np.array([r["filters"] for r in learnt])).reshape(model.filters.shape)
    model.output = share @ np.array([r["output"] for r in learnt])
    shared.destroy()


def _threshold(true: DataFrame, model: CharacterNetwork, recall: float) -> float:
    """The score that a share `recall` of the `true` findings reaches; above all scores without any."""
    shared = true.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"score": shared.value.scores(_features(batch))})

    scores = true.mapInArrow(score, "score double")
    least = scores.agg(F.percentile_approx("score", 1 - recall, 1_000_000)).first()[0]
    return 1.1 if least is None else least


def learn_secrets(findings: DataFrame, recall: float = RECALL, task_findings: int = TASK_FINDINGS) -> CharacterNetwork:
    """A calibrated network from all distinct `findings` (features, label, calibrate)."""
    model = CharacterNetwork()
    findings = written(findings.distinct(), "secret_findings")
    fitted = findings.filter("not calibrate")
    count, true = fitted.agg(F.count("*"), F.sum("label")).first()
    if not true:
        return model
    # Both labels weigh the same.
    weights = np.array([0.5 * count / max(count - true, 1), 0.5 * count / true])
    dealt = fitted.repartition(-(-count // task_findings), "features")
    dealt = dealt.sortWithinPartitions(F.xxhash64("features"), "label").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(PASSES):
        _one_pass(dealt, model, weights)
    dealt.unpersist()
    model.threshold = _threshold(findings.filter("calibrate and label = 1"), model, recall)
    return model


def find_secrets(docs: DataFrame, model: CharacterNetwork | None = None) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_model, base_sha256, spans) for every row of `docs` (doc_id, text, ...).

    `spans` lists kind:start:end by start, then kind; `base_sha256` is the digest of that list without the
    findings of the network. Without a model it is learnt from all of `docs`, with the
    findings of the fixed patterns as labels. Null and empty texts hold nothing, repeated rows come out as often
    as they went in, an empty table gives an empty result, other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        model = learn_secrets(labelled_findings(docs))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    nothing = (0, 0, 0, 0, sha256(""), "")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, block, texts in _texts(batches, 1):
            rows = [nothing] * len(block)
            for i, text in texts.items():
                base = base_spans(text)
                fresh = [(s, e) for s, e in candidates(text) if not any(s < stop and begin < e for _, begin, stop in base)]
                good = model.scores(windows(text, fresh)) >= model.threshold if fresh else []
                spans = base + [("model", s, e) for (s, e), yes in zip(fresh, good) if yes]
                spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
                kinds = [kind for kind, _, _ in spans]
                rows[i] = (*map(kinds.count, KINDS), sha256(joined(base)), joined(spans))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, len(block)),
                    *(pa.array(c, pa.int64()) for c in columns[:4]),
                    *(pa.array(c, pa.string()) for c in columns[4:]),
                ],
                names,
            )

    return docs.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string")
