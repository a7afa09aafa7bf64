"""ARC files written here by hand, converted and read back; all captures are made up."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from rigpulse.llm.web_archives import arc_records, convert_archives, read_warc
from rigpulse.session import work_root

LAYOUT = {
    1: b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Archive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def arc(version: int, captures: list[tuple[str, str, str, bytes]]) -> bytes:
    """An ARC file of ``(url, date, type, block)``."""
    extra = "" if version == 1 else "200 abc - 77 old.arc "
    out = b""
    for url, date, kind, block in [("filedesc://old.arc", "20010203040506", "text/plain", LAYOUT[version]), *captures]:
        out += f"{url} 10.0.0.1 {date} {kind} {extra}{len(block)}\n".encode() + block + b"\n"
    return out


PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
CAPTURES = [
    ("http://a.org/", "20020101000000", "text/html", PAGE + b"hello\n\n\r\n"),
    ("http://a.org/x y", "20010101000000", "text/html; charset=utf-8", PAGE + b"hello\n\n\r\n"),
    ("dns:a.org", "20020101", "text/dns", b"a.org 1.2.3.4"),
    ("http://a.org/empty", "20029901000000", "no-type", PAGE),
    ("http://a.org/bare", "20020101000000", "text/html", b"HTTP/1.0 404 Gone"),
]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("packed", [False, True])
def test_conversion(spark, tmp_path, version, packed):
    data = arc(version, CAPTURES)
    (tmp_path / "old.arc").write_bytes(gzip.compress(data[:200]) + gzip.compress(data[200:]) if packed else data)
    path = f"{work_root(spark, 'test')}/warc"
    convert_archives(spark, str(tmp_path / "old.arc"), path, min_payload_bytes=1)
    found = {r["url"]: r for r in read_warc(spark, path).collect()}
    assert {u: (r["record_type"], r["date"], r["payload"] and bytes(r["payload"])) for u, r in found.items()} == {
        None: ("warcinfo", "2001-02-03T04:05:06Z", LAYOUT[version]),
        "http://a.org/": ("revisit", "2002-01-01T00:00:00Z", None),
        "http://a.org/x y": ("response", "2001-01-01T00:00:00Z", b"hello\n\n\r\n"),
        "dns:a.org": ("resource", "2002-01-01T00:00:00Z", b"a.org 1.2.3.4"),
        "http://a.org/empty": ("response", "2001-02-03T04:05:06Z", b""),
        "http://a.org/bare": ("response", "2002-01-01T00:00:00Z", b""),
    }
    first, later = found["http://a.org/x y"], found["http://a.org/"]
    assert later["refers_to"] == first["record_id"]
    assert later["payload_digest"] == first["payload_digest"]
    assert found["http://a.org/empty"]["http_header"].encode() == PAGE


def test_damaged_files():
    """A wrong length, junk between records and a file cut short."""
    junk = b"\n\nnot a header\n" + arc(1, CAPTURES[:1])[:-6]
    records = list(arc_records("a", arc(1, CAPTURES).replace(b"no-type 30", b"no-type 60") + junk))
    assert [r["url"] for r in records][-2:] == ["filedesc://old.arc", "http://a.org/"]
    assert records[-1]["payload"] == b"hello"[: len(records[-1]["payload"])]
    assert list(arc_records("a", b"")) == []


def test_choice_of_the_response(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, [(f"http://a.org/{n}", "20020101000000", "text/html", PAGE + b"same") for n in range(30)]))
    path = f"{work_root(spark, 'test')}/warc"
    convert_archives(spark, str(tmp_path), path, keep=F.regexp_extract("url", r"/(\d+)$", 1).cast("int"))
    kinds = {r["url"]: r["record_type"] for r in read_warc(spark, path).where("url IS NOT NULL").collect()}
    assert kinds == {f"http://a.org/{n}": "response" if n == 29 else "revisit" for n in range(30)}
