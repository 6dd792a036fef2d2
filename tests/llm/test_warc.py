"""Archives: exact round trip, revisits, lookups by URL, and readability as plain gzip."""

from __future__ import annotations

import gzip

import pytest
from conftest import assert_same_rows, duck

from lakeloom.llm.warc import PAGES_ARCHIVED_AND_READ_BACK_SQL, all_captures, find_captures, pages_archived_and_read_back, read_records, url_key, write_archives, write_index


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("http://www.Example.org/a/b?q=1#top", "org,example,www)/a/b?q=1"),
        ("https://example.org", "org,example)/"),
        ("http://u:p@example.org:8080/x", "org,example:8080)/x"),
        ("http://[::1", "http://[::1"),
        (None, ")/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_round_trip_and_lookup(spark):
    long_page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(i, f"http://h{i % 7}.example.org/{i}", f"page {i} " * (i % 30)) for i in range(200)]
    rows += [(300, "http://a.b/", long_page), (299, None, long_page), (301, "http://a.b/", long_page), (301, "http://a.b/", long_page)]
    rows += [(400, "http://bad host/\r\nX: y", None), (401, "", ""), (None, "http://a.b/", "no id"), (500, "x", "long " * 400_000)]
    captures = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    directory = write_index(captures, block_captures=16)
    back = read_records(all_captures(directory)).collect()
    texts = {i: h for i, _, h in rows}
    assert sorted(str(r.page_id) for r in back) == sorted(str(i) for i, _, _ in rows)
    copies = {r.page_id: r.refers_to for r in back if r.record_type == "revisit"}
    assert {300, 301} <= set(copies) and copies[300] == copies[301] == 299
    for r in back:
        assert r.payload_bytes == len((texts[r.page_id] or "").encode())
        assert r.html == (None if r.record_type == "revisit" else texts[r.page_id] or "")
    found = find_captures(directory, ["https://a.b/", "http://h3.example.org/3", "http://nowhere.org/"])
    assert sorted(str(r.page_id) for r in found.collect()) == ["3", "300", "301", "301", "None"]
    archive = captures.first().file
    with gzip.open(archive) as data:
        assert data.read(10) == b"WARC/1.1\r\n"


def test_matches_sql(spark, sf001):
    cols, rows = duck(sf001, PAGES_ARCHIVED_AND_READ_BACK_SQL, ["pages"])
    got = pages_archived_and_read_back(spark, sf001)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], rows)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, file int")
    assert read_records(all_captures(write_index(write_archives(pages)))).count() == 0
