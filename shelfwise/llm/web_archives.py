"""Converting legacy ARC web archives to WARC.

ARC files name their format version in the first record; it says which fields the
header line of each record has.  The last field is the length of the record, which
is taken by that length, whatever it contains.  ARC has no record types, identifiers or
digests, so they are made up from the content: equal archives give equal WARC
records.  Of equal payloads one record is a response; the others are revisits that
refer to it and repeat no content.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_RECORD = "archive string, position long, url string, ip string, date string, http_head binary, payload binary"
WARC_RECORD = """record_id string, record_type string, refers_to_id string, url string, date string, http_head binary,
                 payload binary, payload_bytes long, payload_digest string"""
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this many bytes are always stored.
LEAST_SHARED = 100
ARCHIVE_BYTES = 16_000_000


def _content(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head of a block, with its closing blank line, and the payload after it."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap and head.startswith(b"HTTP/") else (b"", block)


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of an ARC file; a ``filedesc`` record at its start only sets the version."""
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"ARC header line at {at} has no end")
        values = data[at:end].rstrip(b"\r")
        block_at = end + 1
        if at == 0 and values.startswith(b"filedesc://"):
            length = int(values.rsplit(b" ", 1)[-1])
            fields = ARC_FIELDS[data[block_at:block_at + length].split(b" ", 1)[0]]
        else:
            # A URL may hold blanks, the other fields not, so the line is cut from its end.
            record = dict(zip(fields, values.rsplit(b" ", len(fields) - 1), strict=True))
            length = int(record["length"])
            if block_at + length > len(data):
                raise ValueError(f"ARC record at {at} ends beyond its file")
            head, payload = _parts(data[block_at:block_at + length])
            text = {k: record[k].decode("utf-8", "replace") for k in ("url", "ip", "date")}
            yield {"position": at, **text, "http_head": head, "payload": payload}
        at = block_at + length


def parse_warc(data: bytes) -> Iterator[dict]:
    """The response and revisit records of a WARC file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        at = end + 4 + len(block)
        http_head, payload = _parts(block)
        revisit = head["WARC-Type"] == "revisit"
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield {"record_id": head["WARC-Record-ID"], "record_type": head["WARC-Type"],
               "refers_to_id": head.get("WARC-Refers-To"), "url": head["WARC-Target-URI"], "date": head["WARC-Date"],
               "http_head": http_head, "payload": None if revisit else payload,
               "payload_bytes": int(head["Payload-Length"]), "payload_digest": digest}


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, data in zip(frame["path"], frame["content"]):
                if rows := [{"archive": archive, **row} for row in parse(_content(data))]:
                    yield pd.DataFrame(rows)[[c.split()[0] for c in schema.split(",")]]

    # One archive at a time: each is of bounded size and takes a multiple of it in memory.
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files (plain or gzip) in a folder."""
    return _read(spark, path, parse_arc, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all WARC files (plain or gzip) in a folder, digests verified."""
    return _read(spark, path, parse_warc, WARC_RECORD)


def write_archives(records: DataFrame, path: str, start: bytes = b"") -> None:
    """Writes the binary column ``record`` to gzip files of about ``ARCHIVE_BYTES``, each after ``start``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [start], 0
        for frame in frames:
            for record in frame["record"]:
                parts.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"value": [b"".join(parts)]})
                    parts, size = [start], 0
        if size:
            yield pd.DataFrame({"value": [b"".join(parts)]})

    records.select("record").mapInPandas(run, "value binary").select(F.col("value").cast("string")) \
        .write.option("maxRecordsPerFile", 1).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _identified(order: Column) -> Column:
    """A record identifier made from what the record is, so that another run gives the same."""
    text = F.md5(F.concat_ws("\n", F.coalesce("url", F.lit("")), "date", F.coalesce(order.cast("string"), F.lit("-")), "digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _warc_record(row) -> bytes:
    revisit = row.refers_to is not None
    block = row.http_head + (b"" if revisit else row.payload)
    date = row.date.ljust(14, "0")
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row.record_id,
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Target-URI": row.url, "WARC-IP-Address": row.ip, "WARC-Payload-Digest": f"sha256:{row.digest}",
        "Payload-Length": row.bytes, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": row.refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column) -> None:
    """Writes the records of a folder of ARC files as WARC files.

    Of payloads that are equal and not tiny, the record with the smallest
    ``order`` (an expression over the record's columns; nulls last) is the response.
    Empty payloads are kept as such, repeated records each give a record, and a folder of archives
    without records gives no records.
    """
    records = read_arc(spark, arc_path).withColumn("order", order).withColumn("digest", F.sha2("payload", 256)) \
        .withColumn("bytes", F.octet_length("payload")).withColumn("record_id", _identified(F.col("order")))
    first = F.min(F.struct(F.col("order").isNull().alias("none"), "order", "record_id")).alias("first")
    shared = stored(records.where(f"bytes >= {LEAST_SHARED}").groupBy(F.col("digest").alias("same"))
                    .agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("same", F.col("first.order").alias("first_order"), F.col("first.record_id").alias("first_id")),
                    "shared-payloads")
    typed = records.join(shared, F.expr(f"digest = same and bytes >= {LEAST_SHARED}"), "left") \
        .withColumn("refers_to", F.expr("if(order <=> first_order, null, first_id)"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"record": [_warc_record(row) for row in frame.itertuples(index=False)]})

    columns = ("url", "ip", "date", "http_head", "payload", "digest", "bytes", "record_id", "refers_to")
    write_archives(typed.select(*columns).mapInPandas(run, "record binary"), warc_path)


def http_field(name: str) -> Column:
    """A field of the column ``http_head``, or null."""
    found = F.regexp_extract(F.col("http_head").cast("string"), f"(?i)\\r\\n{name}: *([^\\r\\n]*)", 1)
    return F.when(found != "", found)


def described(records: DataFrame, label: Column) -> DataFrame:
    """One row per WARC record with ``label`` (an expression over its columns), and for revisits that of the response."""
    rows = records.withColumn("label", label)
    responses = rows.where("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("label").alias("refers_to")).distinct()
    return rows.select("label", "payload_bytes", "payload_digest", "record_type", "refers_to_id") \
        .join(responses, F.col("refers_to_id") == F.col("response_id"), "left").drop("refers_to_id", "response_id")
