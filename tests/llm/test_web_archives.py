"""ARC to WARC round trips, on archives made up for the tests."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from shelfwise.llm.web_archives import convert, described, http_field, parse_arc, read_warc

V1 = b"1 0 tests\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 tests\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
LONG = b"<p>\r\n\r\nWARC/1.1 http://x 1.2.3.4 2020 text/html 5\n</p>" * 9 + b"\xff\x00"
PAYLOADS = {1: LONG, 2: LONG, 3: b"tiny", 4: b"tiny", 5: b"", 6: "é".encode() * 50, 7: "é".encode() * 50, 8: b"x" * 200_000}


def archive(version, ids):
    text, rest = (V1, b"text/html") if version == 1 else (V2, b"text/html 200 abc - 0 t.arc")
    first = b"text/plain" if version == 1 else b"text/plain 200 - - 0 t.arc"
    data = b"filedesc://t.arc 0.0.0.0 20200102030405 %s %d\n%s\n" % (first, len(text), text)
    for i in ids:
        block = b"HTTP/1.0 200 OK\r\nNumber: %d\r\n\r\n" % i + PAYLOADS[i]
        data += b"http://h.example/a b?%d 192.0.2.7 20200102030405 %s %d\n%s\n" % (i, rest, len(block), block)
    return data


def test_header_lines_follow_the_version():
    for version in (1, 2):
        records = list(parse_arc(archive(version, PAYLOADS)))
        assert [r["payload"] for r in records] == list(PAYLOADS.values())
        assert {r["url"] for r in records} == {f"http://h.example/a b?{i}" for i in PAYLOADS}
        assert {(r["ip"], r["date"]) for r in records} == {("192.0.2.7", "20200102030405")}


def test_archives_come_back_with_revisits(spark, scratch):
    arc, warc = os.path.join(scratch, "arc"), os.path.join(scratch, "warc")
    os.makedirs(arc)
    with open(os.path.join(arc, "a.arc"), "wb") as one, open(os.path.join(arc, "b.arc.gz"), "wb") as two:
        one.write(archive(1, [2, 4, 6, 8]))
        two.write(gzip.compress(archive(2, [1, 3, 5, 7])))
    number = http_field("Number").cast("long")
    convert(spark, arc, warc, number)
    records = read_warc(spark, warc)
    assert {r.n: r.payload for r in records.select(number.alias("n"), "payload").where("payload is not null").collect()} \
        == {i: p for i, p in PAYLOADS.items() if i not in (2, 7)}
    assert {r.date for r in records.select("date").collect()} == {"2020-01-02T03:04:05Z"}
    got = {r.label: r for r in described(records, number).collect()}
    for i, payload in PAYLOADS.items():
        first = {2: 1, 7: 6}.get(i)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == ("revisit" if first else "response", first)
    assert records.select(F.count_distinct("record_id")).first()[0] == len(PAYLOADS)


def test_a_page_may_have_a_filedesc_address():
    data = archive(1, [3]) + b"filedesc://page 192.0.2.7 20200102030405 text/html 2\nhi\n"
    assert [(r["url"], r["payload"]) for r in parse_arc(data)][1:] == [("filedesc://page", b"hi")]
