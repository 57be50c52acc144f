from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import os

import pytest

from spendcast.llm.web_archives import INDEX, normalise_archives, page_archives, read_archives, warc_records, write_archives

NOW = dt.datetime(2024, 1, 2, 3, 4, 5)
LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
ODD = [(1, "http://a.example/\r\nX: y z", LONG), (2, None, LONG), (7, "http://b.example/", LONG), (7, "http://b.example/", LONG), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", LONG), (-8, "", "x" * 999), (-9, "", "x" * 999), (8, "", "x" * 1000), (9, "", "x" * 1000)]


def _expected(pages):
    newest = {}
    for page, html in pages:
        if page is not None and len(html) >= 1000:
            newest[html] = max(page, newest.get(html, page))
    rows = []
    for page, html in pages:
        first = newest.get(html, page)
        again = page is not None and first != page
        rows.append((page, len(html), hashlib.sha1(html).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(rows, key=repr)


def test_pages_come_back_from_their_archives(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    pages = [(p, (h or "").encode()) for p, h in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, page_archives(spark, folder).collect()), key=repr) == _expected(pages)


def test_odd_pages_and_an_archive_that_is_one_stream(spark, scratch):
    pages = spark.createDataFrame([(*p, "other") for p in ODD], "page_id long, url string, html string, size string")
    write_archives(warc_records(pages.coalesce(1), NOW), f"{scratch}/streams")
    normalise_archives(spark, f"{scratch}/streams", f"{scratch}/normal")
    index = spark.read.schema(INDEX).parquet(f"{scratch}/normal/index")
    records = read_archives(index).collect()
    found = [(r["record_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in records]
    urn = lambda p: None if p is None else f"<urn:page:{p}>"
    unnamed = f"<urn:sha256:{hashlib.sha256(LONG.encode()).hexdigest()}>"
    expected = [(urn(p) or unnamed, n, d, kind, urn(first)) for p, n, d, kind, first in _expected([(p, (h or "").encode()) for p, _, h in ODD])]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {bytes(r["payload"]).decode() for r in records if r["record_type"] == "response"} == {h or "" for _, _, h in ODD}
    assert {r["target_uri"] for r in records if r["record_id"] == urn(1)} == {"http://a.example/%20%20X:%20y%20z"}

    [before], [after] = glob.glob(f"{scratch}/streams/*.gz"), glob.glob(f"{scratch}/normal/archives/*.gz")
    assert gzip.open(before).read() == gzip.open(after).read()
    [row] = index.where("record_id = '<urn:page:8>'").collect()
    with open(after, "rb") as file:
        file.seek(row["offset"])
        assert gzip.decompress(file.read(row["length"])).startswith(b"WARC/1.1\r\n")
    assert read_archives(index.where("record_id = '<urn:page:5>'")).first()["payload"] == b"short"


def test_no_pages_and_a_cut_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(warc_records(none, NOW), f"{scratch}/none")
    normalise_archives(spark, f"{scratch}/none", f"{scratch}/none-normal")
    assert read_archives(spark.read.schema(INDEX).parquet(f"{scratch}/none-normal/index")).count() == 0
    os.mkdir(f"{scratch}/cut")
    with gzip.open(f"{scratch}/cut/a.warc.gz", "wb") as file:  # made up for the test: a record that ends early
        file.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="ends after 3 of 9 bytes"):
        normalise_archives(spark, f"{scratch}/cut", f"{scratch}/cut-normal")
