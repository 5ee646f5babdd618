"""Web archives (WARC): writing pages, and reading them back with segmented
records put together again.

A record longer than a limit is split: its first part keeps the record's type,
the rest follows in continuation records that name the first one as their
origin and carry segment numbers, the last with the total length. HTTP bodies
are in chunked transfer framing.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
# Ends one record and begins the next. Written bodies never contain it, as a
# chunk ends within each place where a payload does.
BETWEEN_RECORDS = b"\r\n\r\n" + VERSION
CHUNK_BYTES = 8_192
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PARSED = ("record string, page string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, segment int, total_length long, block binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, without BETWEEN_RECORDS in it."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), *(m.start() + 4 for m in re.finditer(re.escape(BETWEEN_RECORDS), payload))}
    bounds = [*sorted(cuts), len(payload)]
    chunks = [payload[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("broken chunk")
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) else body


def _record(fields: dict[str, str | int], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def page_records(page: str, copy: int, url: str, payload: bytes, refers_to: str | None, date: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit without a body, or a response, in
    segments of at most ``segment_bytes`` if it is longer."""
    # The fragment tells apart rows that share a page id.
    name = f"urn:x-page:{page}#{copy}"
    # A line break would end the header field.
    shared = {"WARC-Target-URI": re.sub("[\r\n]", lambda c: f"%{ord(c[0]):02X}", url), "WARC-Date": date}
    digest = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", **shared, **digest,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": f"<urn:x-page:{refers_to}>", "Content-Type": "application/http;msgtype=response"},
                      HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", **shared, **digest,
             "Content-Type": "application/http;msgtype=response"}
    if len(block) <= segment_bytes:
        yield _record(first, block)
        return
    for number, start in enumerate(range(0, len(block), segment_bytes), 1):
        fields = first if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", **shared, "WARC-Segment-Origin-ID": f"<{name}>"}
        last = {"WARC-Segment-Total-Length": len(block)} if start + segment_bytes >= len(block) else {}
        yield _record({**fields, "WARC-Segment-Number": number, **last}, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16_384) -> None:
    """Write a record per page (page_id, url, html) to gzipped archives in ``path``.

    Of pages with equal payloads, the one with the largest page_id is a response
    and the others revisit it. A null html is an empty payload, a null url an
    empty address. Pages that share a page_id and a payload are all responses if
    theirs is the largest. An empty table gives an archive without pages.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"),
                         F.monotonically_increasing_id().alias("copy"))
    record = F.concat_ws("#", F.max("page_id"), F.max_by("copy", "page_id")).alias("record")
    shared = (known.groupBy("digest").agg(F.max("page_id").alias("original"), record, F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "original", "record"))
    rows = known.join(shared, "digest", "left").select(
        F.col("page_id").cast("string"), "copy", F.coalesce("url", F.lit("")), "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("record")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([_record(
            {"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x-page-archive>", "WARC-Date": date,
             "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")[:-1]])], names=["record"])
        for batch in batches:
            for row in range(batch.num_rows):
                page, copy, url, payload, refers_to = (c[row].as_py() for c in batch.columns)
                records = page_records(page or "", copy, url, payload, refers_to, date, segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records])], names=["record"])

    # The text writer ends every value with the line feed that the records lack.
    (rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def split_records(value: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a value of the text reader.
    That is one record as a rule; the reader misses a separator now and then
    when it begins like the line ends before it, so lengths decide."""
    at = 0
    while value[at:at + 1]:
        at += len(VERSION) * value.startswith(VERSION, at)
        end = value.index(b"\r\n\r\n", at)
        lines = (line.partition(":") for line in value[at:end].decode("utf-8").split("\r\n"))
        fields = {name.strip().lower(): text.strip() for name, _, text in lines}
        start, at = end + 4, end + 4 + int(fields["content-length"])
        if at > len(value):
            raise ValueError(f"record {fields['warc-record-id']} is cut short")
        yield fields, value[start:at]
        while value[at:at + 2] == b"\r\n":
            at += 2


def parse_record(fields: dict[str, str], block: bytes) -> tuple | None:
    """A PARSED row for a response, revisit or continuation record, else null.
    Only segments keep their block; whole responses are reduced to their
    payload's size and digest."""
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit", "continuation"):
        return None
    name = fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>")
    page = name.removeprefix("urn:x-page:").rpartition("#")[0]
    if "warc-segment-number" in fields:
        total = fields.get("warc-segment-total-length")
        return (name, page, None if kind == "continuation" else kind, None, None, None,
                int(fields["warc-segment-number"]), int(total) if total else None, block)
    if kind == "revisit":
        size = re.search(rb"(?im)^content-length:\s*(\d+)", block)
        return (name, page, kind, fields["warc-refers-to"].strip("<>").removeprefix("urn:x-page:").rpartition("#")[0],
                int(size[1]) if size else None, fields["warc-payload-digest"].removeprefix("sha1:"), None, None, None)
    payload = http_payload(block)
    return name, page, kind, None, len(payload), payload_digest(payload), None, None, None


def reassemble(segments: list[dict]) -> bytes:
    """The block of a segmented record: its parts by number, without gaps, as
    long as the last one says."""
    parts = sorted(segments, key=lambda s: s["segment"])
    block = b"".join(s["block"] for s in parts)
    if [s["segment"] for s in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total_length"] != len(block):
        raise ValueError("segments are missing, repeated or of the wrong total length")
    return block


def read_archives(spark: SparkSession, path: str, page_type: str = "long") -> DataFrame:
    """The pages in archives that write_archives made: page_id, payload_bytes,
    payload_digest (SHA-1 in base 32), record_type and refers_to (the page_id of
    a revisit's response).

    Archives are read as a stream of records, never as whole files. Only the
    segments of split records carry their bytes into a shuffle. A record cut
    short, a missing segment or a wrong total length is an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PARSED.split(", ")]
        types = [{"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]]
                 for c in PARSED.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                values = batch.column(0).slice(at, 256).to_pylist()
                rows = [row for value in values for record in split_records(value or b"") if (row := parse_record(*record))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    @F.pandas_udf("payload_bytes long, payload_digest string")
    def joined(lists: pd.Series) -> pd.DataFrame:
        payloads = [http_payload(reassemble(list(s))) if len(s) else None for s in lists]
        return pd.DataFrame({"payload_bytes": pd.array([None if p is None else len(p) for p in payloads], "Int64"),
                             "payload_digest": [None if p is None else payload_digest(p) for p in payloads]})

    records = spark.read.option("lineSep", BETWEEN_RECORDS.decode()).text(path)
    parsed = records.select(F.col("value").cast("binary")).mapInArrow(parse, PARSED)
    segment = F.when(F.col("segment").isNotNull(), F.struct("segment", "total_length", "block"))
    whole = ("record_type", "refers_to", "payload_bytes", "payload_digest")
    grouped = parsed.groupBy("record", "page").agg(*(F.max(c).alias(c) for c in whole), F.collect_list(segment).alias("segments"))
    return (grouped.withColumn("joined", joined("segments"))
            .select(F.expr(f"try_cast(page AS {page_type})").alias("page_id"),
                    F.coalesce("payload_bytes", "joined.payload_bytes").alias("payload_bytes"),
                    F.coalesce("payload_digest", "joined.payload_digest").alias("payload_digest"), "record_type",
                    F.expr(f"try_cast(refers_to AS {page_type})").alias("refers_to")))
