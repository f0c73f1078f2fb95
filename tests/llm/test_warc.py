"""Archives written and read back whole, and read after damage. All pages and faults are made up."""

import base64
import gzip
import hashlib

import pytest

from cohortscreen.llm import warc

PAGES = [
    (5, "http://a/", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (9, "http://b/\r\nWARC-Type: no", "<p>é</p>", "x"),
    (1, "u", None, "x"), (3, "u", "", "x"), (4, "u", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n", "x"),
    (6, "u", "long " * 50_000, "x"), (7, "u", "\r\n\r\n", "x"), (7, "u", "\r\n\r\n", "x"), (None, "u", "no id", "x"),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("min_bytes, compression", [(0, "none"), (5, "gzip")])
def test_pages_read_back(spark, pages, scratch, min_bytes, compression):
    warc.write_archives(pages, f"{scratch}/archive", min_bytes, 4, compression)
    expected = []
    for page, url, html, _ in PAGES:
        payload = (html or "").encode()
        first = min((p for p, _, h, _ in PAGES if p and (h or "") == (html or "")), default=None)
        again = page is not None and page > first and len(payload) >= min_bytes
        name = lambda p: f"<urn:page:{'' if p is None else p}>"
        expected.append((
            name(page), "revisit" if again else "response", name(first) if again else None, len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if again else payload,
        ))
    found = warc.read_archives(spark, f"{scratch}/archive").collect()
    assert all(r.problem is None for r in found)
    rows = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in found]
    assert sorted(map(repr, rows)) == sorted(repr((*e[:5], e[5] or e[5])) for e in expected)
    assert {r.url for r in found if r.record_id == "<urn:page:9>"} == {"http://b/%0D%0AWARC-Type: no"}


def record(i, payload=b"text"):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return head % (i, digest, len(payload)) + payload + b"\r\n\r\n"


def read(data):
    found = list(warc.read_archive(data))
    return [r.record_id for r in found if not r.problem], [(r.member, r.offset, r.length) for r in found if r.problem]


def test_plain_archive_after_damage():
    a, b, c = record(1), record(2, b"changed"), record(3)
    assert read(a + b + c) == (["<1>", "<2>", "<3>"], [])
    changed = b.replace(b"changed", b"chan9ed")
    assert read(a + changed + c) == (["<1>", "<3>"], [(None, len(a), len(b))])
    assert read(a + b[:-9] + c) == (["<1>", "<3>"], [(None, len(a), len(b) - 9)])
    assert read(b"junk" + a + b"WARC/1.1\r\n" * 3) == (["<1>"], [(None, 0, 4), (None, 4 + len(a), 30)])
    assert read(b"") == ([], [])


def test_compressed_archive_after_damage():
    a, b, c = (gzip.compress(record(i)) for i in (1, 2, 3))
    assert read(a + b + c) == (["<1>", "<2>", "<3>"], [])
    broken = b[:12] + bytes(9) + b[21:]
    assert read(a + broken + c) == (["<1>", "<3>"], [(None, len(a), len(b))])
    assert read(a + b"junk" + c) == (["<1>", "<3>"], [(None, len(a), 4)])
    noise = b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000))
    many = gzip.compress(record(1) + record(2, noise) + record(3))
    ids, gaps = read(many[: len(many) - 9000] + c)
    assert ids == ["<1>", "<3>"] and (None, 0, len(many) - 9000) in gaps
