"""Pages come back from their archives as they went in."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import pytest
import zstandard

from bulkmerge.llm.archives import BETWEEN, DICTIONARY_FRAME, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, refers_to string"


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Invented pages; some share a payload, and some are odd."""
    draw = random.Random(11)
    page = lambda i: f"<html><head><title>Page {i}</title></head><body>" + " ".join(draw.choice(["baran", "été", "dur"]) for _ in range(80))
    made = [(i, f"http://example.test/{i}", page(i)) for i in range(40)]
    noise = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(3000))
    odd = [
        (50, None, None), (51, "http://example.test/é\r\nX: 1", ""), (None, "u", "no id"), (53, "u", noise + BETWEEN.decode() + noise + BETWEEN.decode()),
        (54, "u", "a\r\n\r\nb"), (55, "u", "z" * 3_000_000), (7, "again", made[7][2]),
    ]
    return made + odd + [(i, "copy", made[3][2]) for i in range(100, 130)] + [(-1, "first", made[5][2]), (None, "copy", made[3][2])]


def test_round_trip(spark, rows, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(pages_of(spark, rows), path)
    found = read_archives(spark, path).collect()
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    least = {}
    for i, payload in payloads:
        if i is not None:
            least[payload] = min(i, least.get(payload, i))
    expected = Counter()
    for i, payload in payloads:
        first = least.get(payload)
        revisits = first is not None and i != first
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i, "revisit" if revisits else "response", first if revisits else None, len(payload), digest, None if revisits else payload] += 1
    columns = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    assert Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in (r[c] for c in columns)) for r in found) == expected
    urls = {r["page_id"]: r["url"] for r in found}
    assert urls[50] is None and urls[51] == "http://example.test/é%0D%0AX:%201" and urls[1] == "http://example.test/1"


def test_every_archive_can_be_read_alone(spark, rows, tmp_path):
    """An archive is a series of frames: the dictionary first, then one record each, skippable frames between them."""
    path = tmp_path / "archives"
    write_archives(pages_of(spark, rows), str(path))
    records = 0
    for file in path.glob("part-*"):
        data = file.read_bytes()
        assert data.startswith(DICTIONARY_FRAME)
        size = int.from_bytes(data[4:8], "little")
        known = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8 : 8 + size]))
        rest = data[8 + size :]
        while rest:
            if rest.startswith(BETWEEN):
                rest = rest[len(BETWEEN) :]
                continue
            frame = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
            assert frame.decompress(rest).startswith(b"WARC/1.1\r\nWARC-Type: ")
            records, rest = records + 1, frame.unused_data
    assert records == len(rows)


def test_small_payloads_may_stay_whole(spark, tmp_path):
    copies = pages_of(spark, [(i, "u", html) for i, html in enumerate(["ab", "ab", "abc", "abc"])])
    write_archives(copies, str(tmp_path / "a"), least_bytes=3)
    found = read_archives(spark, str(tmp_path / "a")).collect()
    assert {r["page_id"]: r["refers_to"] for r in found} == {0: None, 1: None, 2: None, 3: 2}


def test_empty_table(spark, tmp_path):
    write_archives(pages_of(spark, []), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
