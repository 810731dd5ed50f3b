"""Test writing and reading WARC archives. All pages and corruption cases are synthetic."""

import hashlib
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from staylens.llm import queries, queries_sql
from staylens.llm.warc import read_archives, read_pages, write_archives
from staylens.llm.warc_format import CorruptArchiveError, parse_record, read_frames
from tests.compare import assert_matches_sql, collect_column, collect_rows
from tests.llm.corpus import PAGES_SCHEMA, prose, with_conflicting_columns

WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Date: 2024-05-01T10:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def test_pages_round_trip_with_dictionary_compression(spark, table, tmp_path):
    rows = [
        (i, f"http://a.test/é{i}", f"<p>{prose(i, 200)}\r\n\r\nWARC/1.1 é")
        for i in range(400)
    ]
    rows.append((400, None, prose("long", 300_000)))
    archive_dir = tmp_path / "archives"
    write_archives(
        table(rows, PAGES_SCHEMA).coalesce(2), str(archive_dir), archive_bytes=200_000
    )

    records = read_archives(spark, str(archive_dir))
    assert sorted(
        collect_rows(records.select("page_id", "url", "payload", "payload_digest"))
    ) == [
        (i, url, html.encode(), hashlib.sha1(html.encode()).hexdigest())
        for i, url, html in rows
    ]
    assert len(list(archive_dir.glob("*.warc.zst"))) >= 4

    record = records.filter("page_id = 5").first()
    archive = (archive_dir / record.archive.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    frame = archive[record.frame_offset :][: record.frame_bytes]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
    assert rows[5][2].encode() in zstandard.ZstdDecompressor(dictionary).decompress(
        frame
    )


def test_edge_case_pages_and_revisit_records(spark, table, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "a b\r\nc", large),
        (2, None, large),
        (None, "u", large),
        *[(9, "z", large)] * 2,
    ]
    rows += [
        (3, "", small),
        (4, "u", small),
        (5, "u", None),
        (6, "u", ""),
        (None, None, None),
    ]
    with_conflicting_columns(table(rows, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    archived_df = queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/archives")
    assert_matches_sql(archived_df, queries_sql.ARCHIVED_PAGES, str(tmp_path))

    records = {
        r.page_id: r for r in read_archives(spark, f"{tmp_path}/archives").collect()
    }
    assert (records[1].url, records[1].payload) == ("a%20b%0D%0Ac", None)
    assert records[1].fields["warc-refers-to"] == records[9].record_id

    pages = read_pages(spark, f"{tmp_path}/archives").select("page_id", "html")
    assert Counter(collect_rows(pages)) == Counter(
        (i, html or "") for i, _, html in rows
    )


def test_empty_input_writes_no_records(spark, table, tmp_path):
    write_archives(table([], PAGES_SCHEMA), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0


def test_supports_uncompressed_dictionary_and_extension_frames():
    dictionary = zstandard.train_dictionary(
        2000, [prose(i, 80).encode() for i in range(200)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(WARC_RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    archive = (
        dictionary_frame + frame + struct.pack("<II", 0x184D2A53, 2) + b"xx" + frame
    )
    assert [content for _, _, content in read_frames(archive, 1000)] == [
        WARC_RECORD
    ] * 2
    fields, block = parse_record(WARC_RECORD)
    assert (fields["note"], block) == ("folded line", b"hello")
    for corrupt_archive in (
        frame,
        archive[:-3],
        dictionary_frame[:-3],
        archive + b"junk",
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_frames(corrupt_archive, 1000))
    with pytest.raises(CorruptArchiveError, match="more than"):
        list(read_frames(archive, 50))


@pytest.mark.parametrize(
    "intact, damaged, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "WARC header"),
        (b"warc-type:", b"warc type:", "no field"),
        (b"WARC-Record-ID", b"Other", "lacks warc-record-id"),
        (b"2024-05-01T", b"Monday ", "no date"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"hello\r\n\r\n", b"hello", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\nWARC/1.0\r\n\r\n", "Content-Length"),
        (b"hello", b"jello", "does not match"),
        (b"sha1:V", b"sha1:1", "unreadable"),
    ],
)
def test_rejects_corrupt_record(intact, damaged, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        parse_record(WARC_RECORD.replace(intact, damaged))


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    frames = [
        zstandard.compress(record)
        for record in (WARC_RECORD, WARC_RECORD[:-1], WARC_RECORD, WARC_RECORD)
    ]
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(frames)[:-5])
    with pytest.raises(PythonException, match=f"cut.warc.zst, byte {len(frames[0])}"):
        read_archives(spark, str(tmp_path)).collect()
    assert Counter(
        collect_column(read_archives(spark, str(tmp_path), strict=False), "error")
    ) == {
        None: 2,
        "the record does not end where Content-Length says": 1,
        "the archive ends inside a frame": 1,
    }
