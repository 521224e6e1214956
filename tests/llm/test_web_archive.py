"""Web archives written to packages and read back."""

import gzip
import hashlib
import io
import json
import os
import zipfile

import pytest

from candlekit.llm import web_archive


def test_pages_come_back_with_revisits(spark, tmp_path):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/ ü?x=1%20", page), (1, None, page), (2, "http://b", page), (4, "http://c", "x"), (5, "http://d", "x"), (6, "u", None), (7, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = os.path.join(tmp_path, "packages")
    web_archive.write_archive(pages, folder)
    got = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 3: 1}
    for page_id, url, html in rows:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == data


def test_no_pages_give_no_records(spark, tmp_path):
    folder = os.path.join(tmp_path, "packages")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_archive(spark, folder).isEmpty()


def test_members_are_found_in_both_directory_forms(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as archive:
            archive.writestr("first", b"a" * 50)
            archive.writestr("second", b"PK\x05\x06 not the end")
            archive.comment = b"PK\x05\x06"
        found = web_archive.members(data, len(data.getvalue()))
        assert {k: data.getvalue()[a : a + n] for k, (a, n) in found.items()} == {"first": b"a" * 50, "second": b"PK\x05\x06 not the end"}


def record(kind, name, block, **fields):
    """A record as other tools write them, made up for the test."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in fields.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_packages_of_other_tools_are_read(spark, tmp_path, monkeypatch):
    http = {"content_type": "application/http;msgtype=response", "WARC_Target_URI": "http://a/%20b"}
    first = [
        record("warcinfo", "info", b"software: x\r\n\r\nmore", Content_Type="application/warc-fields"),
        record("response", "one", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\nbody\r\n\r\nend", **http),
        record("revisit", "two", b"HTTP/1.1 200 OK\r\ncontent-length: 12\r\n\r\n", WARC_Refers_To="<urn:uuid:one>", WARC_Payload_Digest="sha1:ABC", **http),
        record("revisit", "three", b"", **http),
    ]
    packed = [gzip.compress(r) for r in first]
    places = [sum(map(len, packed[:i])) for i in range(len(packed))]
    index = "".join(f"com,a)/ 2024 {json.dumps({'filename': 'x.warc.gz', 'offset': str(p)})}\n" for p in places[1:])
    plain = [record("resource", f"r{i}", b"x" * i) for i in range(5)]
    package = tmp_path / "other.wacz"
    with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("archive/x.warc.gz", b"".join(packed))
        archive.writestr("archive/plain.warc", b"".join(plain))
        archive.writestr("archive/whole.warc.gz", gzip.compress(record("metadata", "m1", b"a") + record("metadata", "m2", b"")))
        archive.writestr("indexes/index.cdx", index)
        archive.writestr("datapackage.json", "{}")
    for size in (web_archive.RANGE_BYTES, 1):
        monkeypatch.setattr(web_archive, "RANGE_BYTES", size)
        rows = web_archive.read_archive(spark, str(tmp_path)).collect()
        got = {r.record_id[10:-1]: r for r in rows}
        assert len(rows) == len(got) == 11 and {r.page_id for r in rows} == {None}
        assert bytes(got["info"].payload) == b"software: x\r\n\r\nmore" and bytes(got["one"].payload) == b"body\r\n\r\nend"
        assert (got["one"].url, got["two"].refers_to_record) == ("http://a/%20b", "<urn:uuid:one>")
        assert (got["two"].payload, got["two"].payload_bytes, got["two"].payload_digest) == (None, 12, "sha1:ABC")
        assert (got["three"].payload_bytes, got["three"].payload_digest) == (None, None)
        assert [got[f"r{i}"].payload_bytes for i in range(5)] == [0, 1, 2, 3, 4]


def test_a_record_that_is_cut_off_is_an_error():
    whole = record("resource", "r", b"x" * 50)
    with pytest.raises(EOFError):
        list(web_archive.parse_records(io.BytesIO(whole[:-20])))
