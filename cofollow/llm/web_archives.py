"""Legacy ARC web archives converted to WARC.

ARC files open with a version block and hold records of one header line and a declared number of
bytes. Version 1 lines have five fields, version 2 lines ten. Each record becomes a WARC record
with an identifier made from its archive and offset, a WARC timestamp, a type and a payload digest.
Records whose payload an earlier record has are written as revisits without the payload. What was not
fetched over HTTP, such as a name server's answer, becomes a resource record.

Header lines that cannot be read are reported, and conversion goes on at the next line that can.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the header line's fields by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
# A line that opens a record: a URL, which may hold spaces, an address, a date, more fields and a length.
_HEADER = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\r\n]* [0-9A-Fa-f.:]+ [0-9]{4,14} [^\r\n]*[0-9]+\r?$", re.M)
# The parts of a date that a short one leaves out.
_FIRST_MOMENT = "00000101000000"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2000
_END = "\r\n\r\n"
_CONVERTED = "record_id string, url string, ip string, date string, http_head string, content_type string, payload binary, payload_digest string, problem string"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file's bytes, without its version block.

    A record that cannot be converted has a ``problem``, and its header line as ``url``. One whose length
    is unreadable or runs past the end of the file is skipped up to the next header line.
    """
    fields, at = None, 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        if not line:
            at += len(content[at : end + 1]) or len(content)
            continue
        record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{at}')}>"
        # From the right, as only the URL can hold spaces.
        parts = line.rsplit(" ", len(fields or ARC_FIELDS["1"]) - 1)
        length = int(parts[-1]) if re.fullmatch("[0-9]+", parts[-1]) else None
        block = content[end + 1 : end + 1 + (length or 0)]
        problem = None
        if length is None:
            problem = "length is not a number"
        elif end < 0 or len(block) < length:
            problem = "record is cut off"
        if problem:
            yield {"record_id": record_id, "url": line, "problem": problem}
            following = _HEADER.search(content, end + 1) if end >= 0 else None
            at = following.start() if following else len(content)
            continue
        at = end + 1 + length
        if fields is None:
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if line.startswith("filedesc:") and version in ARC_FIELDS:
                fields = ARC_FIELDS[version]
                continue
            fields = ARC_FIELDS["1"]  # an archive whose version block is missing
        record = dict(zip(fields, parts))
        date = record.get("date", "")
        try:
            when = datetime.strptime(date[:14] + _FIRST_MOMENT[len(date) :], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        except ValueError:
            when = None
        if len(parts) < len(fields) or when is None:
            yield {"record_id": record_id, "url": line, "problem": "fields are missing" if len(parts) < len(fields) else "date is not valid"}
            continue
        head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        fetched = bool(head) or record["url"].lower().startswith("http")
        if fetched and not head:
            head = f"HTTP/1.1 200 OK\r\nContent-Type: {record['type']}\r\nContent-Length: {len(payload)}".encode()
        yield {
            "record_id": record_id, "url": record["url"], "ip": record["ip"], "date": f"{when:%Y-%m-%dT%H:%M:%SZ}",
            "http_head": head.decode("utf-8", "replace"), "content_type": None if fetched else record["type"],
            "payload": payload, "payload_digest": b32encode(sha1(payload).digest()).decode(),
        }


def converted(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives(path, content)``, as Spark's ``binaryFile`` source reads them.

    Gzipped files are unpacked. Rows with a null path or content, and files without records, give
    nothing; other columns are ignored. ``unreadable`` has the records that are left out.
    """
    return _parsed(archives).where("problem is null").drop("problem")


def unreadable(archives: DataFrame) -> DataFrame:
    """``(record_id, line, problem)``: the header lines of records that ``converted`` leaves out."""
    return _parsed(archives).where("problem is not null").select("record_id", F.col("url").alias("line"), "problem")


def _parsed(archives: DataFrame) -> DataFrame:

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in
                            ("record_id", "url", "ip", "date", "http_head", "content_type", "payload", "payload_digest", "problem")])
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                yield pa.RecordBatch.from_pylist(list(arc_records(name, content)), schema)

    return archives.where("path is not null and content is not null").select("path", "content").mapInArrow(convert, _CONVERTED)


def with_revisits(records: DataFrame, order: str) -> DataFrame:
    """Add ``refers_to``: the record with an equal payload and the least ``order``, null on itself.

    Only the digests are shuffled to find it, reduced per task, so a payload that fills a third of
    the archive does no harm. ``order`` decides ties by the record's identifier.
    """
    keys = records.select("payload_digest", F.struct(order, "record_id").alias("key"))
    first = keys.groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return records.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("first.record_id") != F.col("record_id"), F.col("first.record_id"))
    ).drop("first", "copies")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files of at most ``RECORDS_PER_FILE`` records.

    A WARC record ends with two line breaks, which is the separator given to Spark's text writer.
    """
    revisit = F.col("refers_to").isNotNull()
    resource = F.col("content_type").isNotNull()
    body = F.concat(F.when(resource, "").otherwise(F.concat("http_head", F.lit(_END))), F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(resource, "resource").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), F.replace("url", F.lit(" "), F.lit("%20"))), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"), F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.concat(F.lit("Content-Type: "), F.coalesce("content_type", F.lit("application/http;msgtype=response"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("body").cast("string")),
    ]
    (
        records.withColumn("body", body).select(F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), "body").alias("value"))
        .write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def _headers(block: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n"))}


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of a WARC file's bytes."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = _headers(content[at:end])
        length = int(headers["content-length"])
        block = content[end + 4 : end + 4 + length]
        http = headers["content-type"].startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        yield headers, _headers(head), payload
        at = end + 4 + length + 4


def read_warc(spark, path: str, http_header: str) -> DataFrame:
    """Read WARC files back: ``record_id, record_type, refers_to, payload_bytes, payload_digest, header``.

    ``header`` is the HTTP header named. The digest of a response is computed from its payload; a
    revisit's length and digest are the ones its headers declare, so the length is null without one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows = []
                for warc, http, payload in warc_records(gzip.decompress(content)):
                    revisit, declared = warc["warc-type"] == "revisit", http.get("content-length")
                    rows.append((
                        warc["warc-record-id"], warc["warc-type"], warc.get("warc-refers-to"),
                        (int(declared) if declared else None) if revisit else len(payload),
                        warc["warc-payload-digest"].removeprefix("sha1:") if revisit else b32encode(sha1(payload).digest()).decode(),
                        http.get(http_header.lower()),
                    ))
                columns = list(zip(*rows)) or [()] * 6
                kinds = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2
                names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "header"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        read, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, header string"
    )
