"""Finds and removes personal data, and the words that would give it away.

Fixed patterns find the protected values: e-mail and IP addresses, card and phone numbers. A word that
stands next to such a value discloses it as far as it tells the value apart: in bits, the pointwise mutual
information of word and value, out of the information that the value itself carries. Both come
from counts over the whole corpus. Words that disclose more than a threshold share are findings too, wherever
they stand: far from the value or in another text they still tell who or what is meant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import Span, joined, sha256
from .storage import small_or_shuffled, written
from .text_blocks import Block, binary, blocks, prefix_hashes, span_hashes, word_hashes, word_spans

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that starts no address is consumed whole, as no address starts inside it either.
IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Words looked at on either side of a value, and the share of its information that none may disclose.
NEAR, DISCLOSED = 5, 0.9
#: Different surroundings in which word and value must meet; copies of a passage are one.
MEETINGS = 2
#: Words and texts are looked up by so many leading bits of their hashes; exact matches are taken later.
SLOT_BITS = 26


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The protected values, by kind and then start."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if "." in m[0] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _suspects(block: Block) -> np.ndarray:
    """Texts of the block with a digit or an @; the others hold no value."""
    sign = np.flatnonzero(((block.data >= 48) & (block.data <= 57)) | (block.data == 64))
    return np.unique(np.searchsorted(block.offsets, sign, side="right") - 1)


def _number(text: str) -> int:
    return int.from_bytes(bytes.fromhex(sha256(text)[:16]), "big", signed=True)


def _lower(texts: pa.Array) -> pa.Array:
    """The texts in lower case, letter by letter, so that every character keeps its place."""
    return pc.utf8_lower(texts)


def _term_hashes(words: list[str]) -> list[int]:
    """Hashes of the lower-cased words."""
    if not words:
        return []
    batch = next(iter(blocks(_lower(pa.array([" ".join(words)])), limit=1 << 40)))
    return word_hashes(batch)[0].view(np.int64).tolist()


_SCANNED = "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, near array<struct<value:long,term:long,around:long,start:int,end:int>>"
_NEAR = pa.list_(pa.struct([("value", pa.int64()), ("term", pa.int64()), ("around", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))


def _near(text: str, spans: list[Span]) -> list[dict]:
    """The words around every value of `spans`."""
    found = []
    for _, start, end in spans:
        left = text[max(0, start - 40 * NEAR) : start]
        before = list(_WORD.finditer(left))[-NEAR:]
        after = list(_WORD.finditer(text, end, min(len(text), end + 40 * NEAR)))[:NEAR]
        offset = start - len(left)
        places = [(m.start() + offset, m.end() + offset) for m in before] + [m.span() for m in after]
        places = [(s, e) for s, e in places if not any(s < stop and begin < e for _, begin, stop in spans)]
        words = [text[s:e] for s, e in places]
        around = _number(" ".join(words))
        value = _number(text[start:end].lower())
        for term, (s, e) in zip(_term_hashes(words), places):
            found.append({"value": value, "term": term, "around": around, "start": s, "end": e})
    return found


def _scanned(docs: DataFrame) -> DataFrame:
    nothing = (0, 0, 0, 0, sha256(""), "", [])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary(batch.column(1))
            for block in blocks(texts):
                rows = [nothing] * len(block)
                for i in _suspects(block).tolist():
                    text = texts[block.first + i].as_py().decode()
                    spans = base_spans(text)
                    if spans:
                        kinds, base = [kind for kind, _, _ in spans], joined(spans)
                        rows[i] = (*map(kinds.count, KINDS[:4]), sha256(base), base, _near(text, spans))
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [_NEAR]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(block.first, len(block)) for n in (0, 2)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    [x.split()[0] for x in _SCANNED.split(", ")],
                )

    return docs.mapInArrow(scan, _SCANNED)


def _slots(hashes: DataFrame) -> Broadcast:
    """A bit for every slot, set where one of the `hashes`, a single column of longs, falls."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - SLOT_BITS).cast("int")
    taken = np.zeros(1 << SLOT_BITS, dtype=bool)
    taken[hashes.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return hashes.sparkSession.sparkContext.broadcast(np.packbits(taken, bitorder="little"))


def _in_slots(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash falls into a slot that is taken."""
    slots = hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    return (packed[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counts(held: dict[tuple[int, int | None], int]) -> pa.RecordBatch:
    terms, texts = zip(*held) if held else ((), ())
    return pa.record_batch({"term": pa.array(terms, pa.int64()), "copied": pa.array(texts, pa.int64()), "texts": pa.array(held.values(), pa.int64())})


def _texts_with(docs: DataFrame, terms: DataFrame, repeated: DataFrame) -> DataFrame:
    """(term, texts): how many different texts hold each of `terms`, and words that share a slot with one.

    Words of texts whose keys are in `repeated` are counted once per key, all others where they are read.
    """
    wanted, copied = _slots(terms.select("term")), _slots(repeated.select("text_key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int | None], int] = {}
        for batch in batches:
            keys = batch.column(1).to_numpy()
            several = _in_slots(copied.value, keys)
            for block in blocks(_lower(batch.column(0))):
                words, rows = word_hashes(block, lower=False)
                good = np.flatnonzero(_in_slots(wanted.value, words))
                words, rows = words[good], rows[good]
                order = np.lexsort((rows, words))
                words, rows = words[order], rows[order]
                fresh = np.ones(len(words), dtype=bool)
                fresh[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
                words, rows = words[fresh].view(np.int64), rows[fresh] + block.first
                again = several[rows]
                held.update(dict.fromkeys(zip(words[again].tolist(), keys[rows[again]].tolist()), 1))
                found, texts = np.unique(words[~again], return_counts=True)
                for term, n in zip(found.tolist(), texts.tolist()):
                    held[term, None] = held.get((term, None), 0) + n
            if len(held) > 500_000:
                yield _counts(held)
                held = {}
        yield _counts(held)

    return (
        docs.select("text", "text_key")
        .mapInArrow(count, "term long, copied long, texts long")
        .groupBy("term", "copied")
        .agg(F.sum("texts").alias("texts"))
        .groupBy("term")
        .agg(F.sum(F.when(F.col("copied").isNull(), F.col("texts")).otherwise(1)).alias("texts"))
    )


def disclosing_terms(docs: DataFrame, near: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """(value, term, share) of the words in `near` that disclose `disclosed` or more of a value's information.

    `docs` has text and text_key. Every count is one of different texts, so copies change no share.
    """
    keys = written(docs.groupBy("text_key").agg(F.count("*").alias("rows")), "private_texts")
    everything = keys.count()

    def share(texts: str) -> Column:
        """Mutual information of word and value by the value's own, if so many texts hold the word."""
        mutual = F.log2(everything * F.col("together") / (F.col(texts) * F.col("with_value")))
        return mutual / F.greatest(F.log2(everything / F.col("with_value")), F.lit(1e-9))

    values = near.groupBy("value").agg(F.countDistinct("text_key").alias("with_value"))
    # A word is in as many texts at least as it stands near values in; that alone rules out common words.
    least = near.groupBy("term").agg(F.countDistinct("text_key").alias("near_values"))
    met = written(
        near.groupBy("value", "term")
        .agg(F.countDistinct("around").alias("surroundings"), F.countDistinct("text_key").alias("together"))
        .filter(F.col("surroundings") >= MEETINGS)
        .join(values, "value")
        .join(least, "term")
        .filter(share("near_values") >= disclosed),
        "met_terms",
    )
    return (
        met.join(_texts_with(docs, met, keys.filter("rows > 1")), "term")
        .select("value", "term", share("texts").alias("share"))
        .filter(F.col("share") >= disclosed)
    )


def _clear_of(values: list[Span], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each place overlaps none of the `values`."""
    begins, stops = np.array(sorted((begin, stop) for _, begin, stop in values)).T
    before = np.searchsorted(begins, ends)
    return np.concatenate(([0], np.maximum.accumulate(stops)))[before] <= starts


_PLACES = "text_key long, term long, start int, end int"


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_key, term, start, end) of every word of `docs` that is one of `terms` and not part of a value."""
    wanted = _slots(terms.select("term"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = binary(batch.column(0)), batch.column(1).to_numpy()
            for block in blocks(_lower(batch.column(0))):
                starts, ends, rows = word_spans(block)
                words = span_hashes(prefix_hashes(block.data), starts, ends)
                good = np.flatnonzero(_in_slots(wanted.value, words))
                if not len(good):
                    continue
                words, rows = words[good].view(np.int64), rows[good]
                # Places count characters: bytes that do not continue one.
                characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                first = characters[block.offsets[rows]]
                starts, ends = characters[starts[good]] - first, characters[ends[good]] - first
                clear = np.ones(len(good), dtype=bool)
                for row in np.intersect1d(rows, _suspects(block)).tolist():
                    values = base_spans(texts[block.first + row].as_py().decode())
                    if values:
                        here = slice(*np.searchsorted(rows, [row, row + 1]))
                        clear[here] = _clear_of(values, starts[here], ends[here])
                columns = keys[rows + block.first], words, starts.astype(np.int32), ends.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c[clear]) for c in columns], [x.split()[0] for x in _PLACES.split(", ")])

    return docs.select("text", "text_key").mapInArrow(find, _PLACES)


def find_private_data(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, n_term, base_sha256, spans) for every row of `docs` (doc_id, text, ...).

    `spans` lists kind:start:end by kind, then start; `base_sha256` is the digest of that list without the
    disclosing words, which come last as kind 'term'. Null and empty texts hold nothing, repeated rows come out as
    often as they went in, an empty table gives an empty result, other columns are ignored.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"), key.alias("text_key"))
    scanned = written(_scanned(docs), "private_values")
    near = scanned.filter(F.size("near") > 0).select("text_key", F.explode("near").alias("n")).select("text_key", "n.*")
    terms = written(disclosing_terms(docs, near, disclosed).select("term").distinct(), "disclosing_terms")
    # What a value cuts off a word is a word beside it, but none of the whole text.
    places = _places(docs, terms).union(near.select("text_key", "term", "start", "end"))
    words = written(
        places.join(small_or_shuffled(terms), "term", "left_semi")
        .select("text_key", "start", "end")
        .distinct()
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("words")),
        "disclosing_places",
    )
    listed = F.transform("words", lambda w: F.concat_ws(":", F.lit("term"), w["start"], w["end"]))
    return scanned.drop("near").join(small_or_shuffled(words), "text_key", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_term"),
        "base_sha256",
        F.when(F.col("words").isNull(), F.col("base")).otherwise(F.concat_ws(",", F.nullif("base", F.lit("")), F.array_join(listed, ","))).alias("spans"),
    )


def sanitised(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """`docs` with every finding in its text generalised to its kind, as in [email]; disclosing words are removed.

    `findings` is the result of `find_private_data`. Rows that share a doc_id must share their text.
    """
    columns, schema = docs.columns, docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist()):
                parts, at = [], 0
                places = sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in (spans or "").split(",") if x))
                for start, end, kind in places:
                    if start >= at:
                        parts += [text[at:start], "" if kind == "term" else f"[{kind}]"]
                    at = max(at, end)
                texts.append(text if text is None else "".join(parts) + text[at:])
            kept = [pa.array(texts, batch.schema.field(n).type) if n == "text" else batch[n] for n in columns]
            yield pa.RecordBatch.from_arrays(kept, columns)

    found = findings.filter("spans <> ''").select("doc_id", F.col("spans").alias("_spans")).distinct()
    return docs.join(small_or_shuffled(found), "doc_id", "left").select(*columns, "_spans").mapInArrow(clean, schema)
