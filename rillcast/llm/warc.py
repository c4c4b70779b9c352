"""Write pages to WARC 1.1 archives and read individual records by byte offset.

Each record is a separate gzip member, so it can be fetched with a range read. Tasks access the archives through
``pyarrow.fs``, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.llm.expressions import text_or_empty
from rillcast.llm.members import MemberWriter, resolve_folder_uri, open_members
from rillcast.llm.steps import stored
from rillcast.llm.workers import map_rows
from rillcast.operators.planning import broadcast_if_small

ARCHIVE_BYTES = 2**28
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    digits = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0),
        lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0"),
    )
    return F.translate(
        F.concat_ws("", digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII so it is safe in headers and index lines."""
    return quote(url, safe=_URL_PUNCTUATION) if url else _NO_URL


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html), and return (url, file, offset, length) for each.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id gets a response
    record, and the others get revisit records that refer to it and omit the payload. Ties are broken by the smallest
    URL, null page_ids sort last, and exact duplicate rows produce identical records. Null html is treated as empty, a
    null or empty URL is written as about:blank, other columns are ignored, and empty input produces no files.

    Files are content-addressed, so task retries cannot corrupt them. A retry may leave an unlisted orphan file.
    """
    payloads = pages.select(
        F.struct(
            F.col("page_id").isNull().alias("unnamed"),
            F.col("page_id").cast("long").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records = payloads.join(
        broadcast_if_small(stored(originals, "originals")), "digest", "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = resolve_folder_uri(pages.sparkSession, folder)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            captures = []
            with MemberWriter(uri, ".warc.gz") as archive:
                for row in chain([first_row], rows):
                    offset, length = archive.add(_format_record(**row, date=date))
                    captures.append((target_uri(row["page"]["url"]), offset, length))
                    if offset + length >= archive_bytes:
                        break
            yield from (
                dict(url=url, file=archive.name, offset=start, length=length)
                for url, start, length in captures
            )

    return stored(
        map_rows(
            records,
            write_partition,
            "url string, file string, offset long, length long",
        ),
        "captures",
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each (file, offset, length) as ``RECORD_SCHEMA``. Revisit records have a null payload."""
    uri = resolve_folder_uri(captures.sparkSession, folder)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file_name, locations in groupby(rows, itemgetter("file")):
            with open_members(uri, file_name) as read_member:
                for location in locations:
                    yield _parse_record(
                        read_member(location["offset"], location["length"])
                    )

    # Partition by file and offset range so nearby records share a task and large files are read in parallel.
    locations = captures.select("file", "offset", "length").repartition(
        "file", F.shiftright("offset", 16)
    )
    return map_rows(
        locations.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _format_record(
    page: dict, payload: bytes, digest: str, original: dict | None, date: str
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, page):
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError(f"not a whole WARC record: {record[:80]!r}")
    block = body[: int(headers["content-length"])]
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": (
            block.partition(b"\r\n\r\n")[2]
            if headers["warc-type"] == "response"
            else None
        ),
    }
