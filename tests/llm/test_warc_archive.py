"""Archives against their pages: an exact round trip, and reads of single records."""

import base64
import gzip
import hashlib
import os

from tagstream.llm.warc_archive import read_records, write_archives

PAGES = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, "http://a/9", "<p>same</p>"),
         (3, None, None), (4, "http://a/4\r\nX: y", ""), (5, "http://ü/", "é\r\n\r\n𝔘" * 90_000),
         (None, "http://a/n", "<p>same</p>"), (None, "http://a/n", "alone"), (7, "", "WARC/1.1\r\n\r\n"),
         (8, "http://a/8", "x"), (8, "http://a/8", "x")]


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")


def test_round_trip(spark, tmp_path):
    index = write_archives(spark, _pages(spark).repartition(3), str(tmp_path / "a"))
    got = read_records(index, str(tmp_path / "a")).collect()
    assert len(got) == len(PAGES) == index.count()
    largest = {}
    for i, _, html in PAGES:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, url, html in PAGES:
        body = (html or "").encode()
        original = largest[html or ""]
        stored = original in (-1, i)
        want.append((i, url.replace("\r", "%0D").replace("\n", "%0A") if url else url, len(body), _digest(html),
                     "response" if stored else "revisit", None if stored else original, body if stored else None))
    key = lambda r: repr(r)
    assert sorted([(r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got], key=key) == sorted(want, key=key)


def test_selected_records_and_short_payloads(spark, tmp_path):
    index = write_archives(spark, _pages(spark), str(tmp_path / "b"), least_bytes=5)
    one = read_records(index.where("url = 'http://a/9'"), str(tmp_path / "b")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(9, b"<p>same</p>")]
    kinds = {(r.page_id, r.record_type) for r in read_records(index, str(tmp_path / "b")).collect()}
    assert {(3, "response"), (4, "response"), (1, "revisit"), (8, "response")} <= kinds
    name = next(f for f in os.listdir(tmp_path / "b") if f.endswith(".gz"))
    with gzip.open(tmp_path / "b" / name) as f:
        assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark, tmp_path):
    index = write_archives(spark, _pages(spark, []), str(tmp_path / "c"))
    assert read_records(index, str(tmp_path / "c")).collect() == []
