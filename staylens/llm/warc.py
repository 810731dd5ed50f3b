"""Read and write web pages as Zstandard-compressed WARC archives on any Spark file system.

Edge cases: a null page is stored as an empty one, and a null URL or id is read back as null. Spaces
and control characters in a URL are percent-encoded. A null id sorts first; duplicate pages that tie
for the largest id are all written as responses. Other columns are not stored, and empty input
produces no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.llm.steps import null_safe_join, materialize, text_or_empty
from staylens.llm.warc_format import (
    CorruptArchiveError,
    verify_digest,
    compress_records,
    format_record,
    parse_record,
    parse_digest,
    read_frames,
    skippable_header,
)
from staylens.session import run_concurrently
from staylens.sources.folders import Folder

SUFFIX = ".warc.zst"

RECORDS_SCHEMA = """
    archive string, frame_offset bigint, frame_bytes bigint, record_type string, record_id string,
    date string, url string, page_id bigint, refers_to bigint, payload_bytes bigint,
    payload_digest string, payload binary, fields map<string, string>, error string"""

_NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 * 2**20
_MAX_CONCURRENT_RENAMES = 16


def _batch_by_size(items: Iterable, size_fn, batch_bytes: int) -> Iterator[list]:
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        n_bytes += size_fn(item)
        if n_bytes >= batch_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _target_uri(page: dict) -> str:
    url = page["url"]
    return (
        _NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = "sha1:" + base64.b32encode(page["sha1"]).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = _HTTP_HEAD.format(len(page["payload"])).encode()
    return format_record(
        fields, http_header if original else http_header + page["payload"]
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the page with the same payload and the largest id, or null for that page."""
    payload = text_or_empty("html").cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    # Detect duplicates with SHA-256, because SHA-1 collisions can be crafted.
    df = df.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.length("payload") >= min_bytes)
        .groupBy("sha256")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    return df.join(materialize(originals, "originals"), "sha256", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "unhex(sha1(payload)) AS sha1",
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Rename the ``.txt`` output files to ``SUFFIX``, concurrently since renames are I/O-bound."""
    folder = Folder(spark, path)
    names = [name for name in folder.names() if name.endswith(".txt")]

    def rename_shard(shard: int) -> None:
        for name in names[shard::_MAX_CONCURRENT_RENAMES]:
            folder.rename(name, name.removesuffix(".txt") + SUFFIX)

    tasks = (
        partial(rename_shard, shard)
        for shard in range(min(len(names), _MAX_CONCURRENT_RENAMES))
    )
    run_concurrently(spark, tasks, _MAX_CONCURRENT_RENAMES)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row to a new folder.

    Pages of at least ``min_revisit_bytes`` are deduplicated: the largest id becomes a response and
    the others become revisits of it. An archive rolls over at ``archive_bytes`` of records.

    Each archive is written as one line by Spark's text writer, so only files from successful tasks
    are committed. The line separator falls inside a trailing skippable frame, which readers ignore.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for chunk in _batch_by_size(records, len, archive_bytes):
            yield pa.record_batch(
                {"archive": [compress_records(chunk) + skippable_header(1)]}
            )

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        encode_archives, "archive binary"
    )
    writer = archives.selectExpr("CAST(archive AS STRING)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep="\n")
    _rename_archives(pages.sparkSession, path)


def _parse_page_id(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _record_to_row(record: bytes) -> dict:
    fields, block = parse_record(record)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    declared_digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        algorithm, value = (
            parse_digest(declared_digest) if declared_digest else (None, None)
        )
        length_match = _HTTP_LENGTH.search(http_header)
        payload = None
        n_bytes = int(length_match[1]) if length_match else None
        digest = value.hex() if algorithm == "sha1" else None
    else:
        is_complete = fields.keys().isdisjoint(
            ("warc-truncated", "warc-segment-number")
        )
        verify_digest(payload, declared_digest if is_complete else None)
        n_bytes = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": None if url == _NO_URL else url,
        "page_id": _parse_page_id(fields.get("page-id")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
        "fields": fields,
    }


def _iter_records(archive_path: str, archive: bytes, max_bytes: int) -> Iterator[dict]:
    """Yield one row per frame. Stop at an undecodable frame, as the next one cannot be located."""
    end = 0
    try:
        for offset, length, record in read_frames(archive, max_bytes):
            end, location = offset + length, {
                "frame_offset": offset,
                "frame_bytes": length,
            }
            try:
                yield {"archive": archive_path, **location, **_record_to_row(record)}
            except CorruptArchiveError as error:
                yield {"archive": archive_path, **location, "error": str(error)}
    except CorruptArchiveError as error:
        unread_range = {"frame_offset": end, "frame_bytes": len(archive) - end}
        yield {"archive": archive_path, **unread_range, "error": str(error)}


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one ``RECORDS_SCHEMA`` row per record.

    Frame checksums, headers, lengths and digests are validated. Corrupt data fails the job if
    ``strict``, and otherwise yields a row with its location and the ``error``. A revisit has the
    size and SHA-1 of the full payload, but no ``payload``. A task holds one compressed archive at a
    time, which Spark limits to 2 GB, and decodes it record by record.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive_path, content in zip(*batch.columns):
                for row in _iter_records(
                    archive_path.as_py(), content.as_buffer(), max_record_bytes
                ):
                    if strict and "error" in row:
                        raise CorruptArchiveError(
                            f"{archive_path}, byte {row['frame_offset']}: {row['error']}"
                        )
                    yield row

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def estimate_row_bytes(row: dict) -> int:
            return len(row.get("payload") or b"") + 1024

        for chunk in _batch_by_size(
            iter_rows(batches), estimate_row_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(decode_archives, RECORDS_SCHEMA)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(page_id, url, html)`` for each response and revisit in the archives at ``path``.

    A revisit gets the payload of the record it refers to, or null if that record is not in these
    archives. Payloads are decoded as UTF-8, with invalid bytes replaced by U+FFFD.
    """
    records = read_archives(spark, path).selectExpr(
        "page_id",
        "url",
        "make_valid_utf8(CAST(payload AS STRING)) AS html",
        "record_type",
        "if(record_type = 'revisit', fields['warc-refers-to'], record_id) AS origin",
    )
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("origin").agg(F.min("html").alias("html"))
    revisits = records.where("record_type = 'revisit'").drop("html")
    pages = responses.unionByName(
        null_safe_join(revisits, originals, ["origin"], "left")
    )
    return pages.select("page_id", "url", "html")
