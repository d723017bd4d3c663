"""Source divergence against a plain calculation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bulkmerge.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def frame(spark, docs):
    return spark.createDataFrame([(i, *d, "x", None) for i, d in enumerate(docs)], SCHEMA).repartition(3)


def plain(docs, documents, terms):
    """Every part of the report, one term at a time."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in found]
        counts[lang, source].update(found)
        holders[lang].update(set(found))
    rows = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in holders[lang].items() if n >= documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 5) // (sum(counter[t] for t in kept) + 5 * len(kept))

        for source, own in groups.items():
            pairs = [(sum(abs(share(own, t) - share(other, t)) for t in kept), item) for item, other in groups.items() if item != source]
            over = [(share(own, t) - share(whole, t), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, values, most in (("pair", pairs, None), ("term", over, terms)):
                ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return rows


@pytest.fixture(scope="module")
def docs():
    """Invented texts: two languages whose sources prefer other words, and odd rows."""
    draw = random.Random(5)
    words = ["Baran", "été", "漢字", "dur", "SET", "tin", "fo_gu", "x1y", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    made = []
    for i in range(120):
        source = f"s{i % 4}"
        pool = words[i % 4 :: 2] + words[:3]
        made.append((" ".join(draw.choice(pool) for _ in range(draw.randrange(40))), "ab"[i % 3 == 0], source))
    return made + [(None, "a", "s9"), ("", None, None), ("dur", None, "s1"), ("dur 9", "a", None), ("dur " * 30_000, "b", "s0")] + made[:2]


def test_shares_agree_with_a_plain_calculation(spark, docs):
    found = divergence.source_divergence(frame(spark, docs), documents=5, terms=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, 5, 4))


def test_blocks_of_terms_change_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
    monkeypatch.setattr(divergence, "GATHERED", 10)
    found = divergence.source_divergence(frame(spark, docs), documents=5, terms=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, 5, 4))


def test_empty_table(spark):
    assert divergence.source_divergence(frame(spark, [])).count() == 0
