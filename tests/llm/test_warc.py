"""Archives give back what was written, whatever the pages contain and wherever ranges are cut."""

from __future__ import annotations

import hashlib

import pytest

from gantry.llm.warc import parse_record, read_archives, write_archives
from gantry.session import run_dir

LONG = "<p>ü</p>" * 200
#: A made-up record inside a page, as an archive of archives would hold it, and broken ones.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a/1", LONG), (2, None, LONG), (3, "http://a b/\r\n3", LONG), (4, "u", None), (5, "u", ""),
    (6, "u", "short"), (7, "u", "short"), (8, "u", INNER), (9, "u", INNER * 3 + "end"), (10, "u", "WARC/1.1\r\nno header"),
    (11, "u", "WARC/1.0\r\nContent-Length: 99999999999\r\n\r\n"), (12, "u", INNER[:-4]), (13, "u", "\r\n\r\n" + LONG + INNER),
    (14, "u", "WARC/1.1\r\n" * 300), (15, "u", "x" * 999), (16, "u", "x" * 999),
]


def number(name):
    return int(name.strip("<>").removeprefix("urn:page:")) if name else None


@pytest.mark.parametrize("range_bytes", [61, 5_000, 16_000_000])
def test_round_trip(spark, range_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, same string")
    path = run_dir(spark, "test-archives")
    write_archives(pages.repartition(2), path)
    got = {number(r.record_id): r for r in read_archives(spark, path, range_bytes=range_bytes).collect()}
    assert sorted(got) == [p[0] for p in PAGES]
    for page, _, html in PAGES:
        payload, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, number(row.refers_to)) == (("revisit", 3) if page in (1, 2) else ("response", None))
        assert row.payload == (None if page in (1, 2) else payload)
    assert got[3].target_uri == "http://a%20b/%20%203" and got[2].target_uri == "urn:page:2"


def test_repeated_rows_and_null_keys(spark):
    pages = [(7, "u", LONG), (7, "u", LONG), (5, "u", LONG), (5, "u", LONG), (None, "u", LONG)]
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = read_archives(spark, path, payloads=False).collect()
    assert sorted((r.record_id, r.record_type) for r in rows) == sorted(
        [("<urn:page:7>", "response")] * 2 + [("<urn:page:5>", "revisit")] * 2 + [("<urn:page:>", "response")]
    )


def test_binary_payloads_and_empty_tables(spark):
    path = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([(1, "u", b"\xff\x00\x80")], "page_id long, url string, html binary"), path)
    assert read_archives(spark, path).first().payload == b"\xff\x00\x80"
    none = run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert read_archives(spark, none).count() == 0


def test_parse_record():
    record = parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n\r\na\r\n\r\nb")
    assert (record["warc-type"], record["payload"]) == ("response", b"a\r\n\r\nb")
