"""ARC archives through the converter: bytes come back, repeated payloads are stored once."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from pitwall.llm.warc import arc_records, convert, read_arc, read_warc

V1 = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HEAD = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n"
LONG = b"\x00\xff\xfe bytes \r\n\r\nWARC/1.1\r\n\r\n" * 9


def _v1(records):
    out = b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain %d\n%s\n" % (len(V1), V1)
    for url, date, block in records:
        out += b"%s 1.2.3.4 %s text/html %d\n%s\n" % (url, date, len(block), block)
    return out


def _v2(records):
    out = b"filedesc://b.arc 0.0.0.0 19970923142103 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(V2), V2)
    for url, date, block in records:
        out += b"%s 1.2.3.4 %s text/html 200 x - 77 b.arc %d\n%s\n" % (url, date, len(block), block)
    return out


def test_both_versions_are_parsed():
    records = [(b"http://a b/c", b"19961031123456", HEAD + LONG), (b"dns:x", b"199610311234", b"1.2.3.4"), (b"http://e/", b"19961031123456", b"")]
    for archive in (_v1(records), _v2(records)):
        rows = list(arc_records("p", archive))
        assert [r[1] for r in rows] == ["response", "resource", "resource"]
        assert rows[0][2:5] == ("http://a b/c", "1996-10-31T12:34:56Z", "1.2.3.4")
        assert rows[1][3] == "1996-10-31T12:34:00Z"
        assert (rows[0][6], rows[0][7], rows[0][9]) == (HEAD, LONG, hashlib.sha256(LONG).hexdigest())
        assert not any(r[10] for r in rows)
    assert list(arc_records("p", _v1(records[:1])[:-50]))[0][10]
    with pytest.raises(ValueError, match="no ARC record header at byte"):
        list(arc_records("p", _v1(records) + b"stray line\n"))


def test_compressed_archives_and_urls_like_version_blocks():
    records = [(b"filedesc://x", b"19961031123456", HEAD + LONG), (b"http://e/", b"19961031123456", b"")]
    plain = _v2(records)
    assert [r[2] for r in arc_records("p", plain)] == ["filedesc://x", "http://e/"]
    parts = [gzip.compress(part) for part in (plain[:150], plain[150:])]
    assert list(arc_records("p", b"".join(parts))) == list(arc_records("p", plain))


def test_round_trip_and_revisits(spark):
    early, late = b"19960101000000", b"19990101000000"
    archives = [
        ("a", _v1([(b"http://late", late, HEAD + LONG), (b"http://own", late, HEAD + "é".encode() * 60), (b"http://short", late, HEAD + b"x")]), 1),
        ("b", _v2([(b"http://early", early, HEAD + LONG), (b"http://short2", late, HEAD + b"x"), (b"http://none", late, HEAD)]), 1),
        ("c", None, 1),
        ("d", b"", 1),
    ]
    df = spark.createDataFrame(archives, "path string, content binary, head int")
    assert read_arc(df, payload=False).count() == 6
    got = {r.target_uri: r for r in read_warc(spark, convert(df)).collect()}
    assert len(got) == 6
    assert {u for u, r in got.items() if r.record_type == "revisit"} == {"http://late"}
    assert bytes(got["http://early"].payload) == LONG and bytes(got["http://early"].head) == HEAD
    assert got["http://late"].refers_to == got["http://early"].record_id
    assert got["http://late"].payload_digest == got["http://early"].payload_digest
    assert bytes(got["http://own"].payload).decode() == "é" * 60
    assert got["http://none"].payload_bytes == 0
    assert len({r.record_id for r in got.values()}) == 6


def test_no_archives(spark):
    empty = spark.createDataFrame([], "path string, content binary")
    assert read_warc(spark, convert(empty)).count() == 0


def test_files_are_cut_by_bytes(spark, scratch):
    pages = [(b"http://e/%d" % i, b"19961031123456", HEAD + b"%d " % i + b"x" * size) for i, size in enumerate([20_000] * 30 + [300_000] + [10] * 50)]
    folder = convert(spark.createDataFrame([("a", _v1(pages))], "path string, content binary"), f"{scratch}/warc", file_bytes=100_000)
    sizes = sorted(r.length for r in spark.read.format("binaryFile").load(folder).select("length").collect())
    assert len(sizes) > 6 and sizes[-2] <= 101_000 and sizes[-1] < 302_000
    assert read_warc(spark, folder).count() == len(pages)
