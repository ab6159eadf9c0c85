"""Test web archive round trips and compatibility with Python's zipfile module. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from leadloom.llm import plans, web_archives
from leadloom.llm.warc_records import encode_record
from leadloom.llm.zip_directory import list_members
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_prose, read_sample_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00🌿"),
    (4, "http://example.org/long", generate_prose(0, 60_000)),
    (5, "http://example.org/twice", "<p>twice</p>"),
    (5, "http://example.org/twice", "<p>twice</p>"),
    (None, "http://example.org/none", "<p>twice</p>"),
    *[
        (n, f"http://example.org/{n}", "<p>the same page again</p>")
        for n in range(400, 100, -1)
    ],
    *[(n, f"http://example.org/{n}", generate_prose(n, 50)) for n in range(500, 700)],
]


def build_expected_report(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    return expected


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize(
    "comment",
    [b"", b"PK\x05\x06 is the signature, and this comment is a trap PK\x05\x06"],
)
def test_list_members_locates_entries_written_by_zipfile(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {"empty": b"", "größer/b.warc": b"b" * 70_000, "c": b"c" * 5}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in contents.items():
            archive.writestr(name, content)
    data = bytearray(buffer.getvalue())
    if zip64:
        # Simulate a file over 4 GB, where only the ZIP64 record holds the central directory's location.
        data[-len(comment) - 10 : -len(comment) - 2] = b"\xff" * 8
    reader = pa.BufferReader(bytes(data))
    assert {
        m.name: reader.read_at(m.size, m.data_offset(reader))
        for m in list_members(reader)
    } == contents
    with pytest.raises(ValueError, match="no ZIP directory"):
        list(list_members(pa.BufferReader(bytes(data[:-1]))))


@pytest.mark.parametrize(
    ("pages", "min_bytes"), [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 20), ([], 0)]
)
def test_round_trip_preserves_pages(spark, tmp_path, no_broadcasts, pages, min_bytes):
    archives_df = web_archives.write_archives(
        table(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        min_bytes,
        archive_bytes=50_000,
    )
    records_df = web_archives.read_records(
        web_archives.read_index(archives_df, split_bytes=700)
    )
    assert_rows_equal(
        web_archives.resolve_revisits(records_df).select(*REPORT_COLUMNS),
        build_expected_report(pages, min_bytes),
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert all(
        row.payload == payloads[row.page_id]
        for row in records_df.where("record_type = 'response'").collect()
    )


def test_archive_is_readable_by_standard_tools_and_supports_random_access(
    spark, tmp_path
):
    archives_df = web_archives.write_archives(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    with zipfile.ZipFile(archives_df.first().path.removeprefix("file:")) as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read("archive/data.warc.gz")).count(
            b"\r\nWARC-Type: "
        ) == len(EDGE_CASE_PAGES)
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )
    filtered_index_df = web_archives.read_index(archives_df).where(
        "url IN ('http://example.org/600', 'http://example.org/long')"
    )
    expected = [
        (600, generate_prose(600, 50).encode()),
        (4, generate_prose(0, 60_000).encode()),
    ]
    assert_rows_equal(
        web_archives.read_records(filtered_index_df).select("page_id", "payload"),
        expected,
    )


def write_external_archive(
    path: Path, index_name: str | None, warc_compression: int = zipfile.ZIP_STORED
) -> None:
    """Write an archive with one plain and one gzipped WARC member. The last two records are deliberately corrupt."""
    valid_record = encode_record({"WARC-Type": "response"}, b"sound")
    bad_digest_record = encode_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{'A' * 32}"}, b"altered"
    )
    warcs = {
        "a.warc": [gzip.decompress(valid_record)],
        "b.warc.gz": [valid_record, valid_record[:-9], bad_digest_record],
    }
    index_lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as archive:
        for name, records in warcs.items():
            archive.writestr(f"archive/{name}", b"".join(records), warc_compression)
            for n, record in enumerate(records):
                location = {
                    "filename": name,
                    "offset": str(sum(map(len, records[:n]))),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"org,example)/ 20240101000000 {json.dumps(location)}"
                )
        if index_name:
            index = "\n".join(index_lines).encode()
            archive.writestr(
                index_name,
                gzip.compress(index) if ".gz" in index_name else index,
                zipfile.ZIP_DEFLATED,
            )


def test_reads_compressed_indexes_and_reports_corrupt_records(spark, tmp_path):
    write_external_archive(tmp_path / "one.wacz", "indexes/index.cdx.gz")
    write_external_archive(tmp_path / "t w o.zip", "index.cdxj")
    records_df = web_archives.read_records(
        web_archives.read_index(web_archives.find_archives(spark, str(tmp_path)))
    )
    expected = [
        (b"sound", None),
        (b"sound", None),
        (None, "The record cannot"),
        (None, "The payload does "),
    ]
    assert_rows_equal(records_df.selectExpr("payload", "left(error, 17)"), expected * 2)


@pytest.mark.parametrize(
    ("index_name", "method", "complaint"),
    [
        (None, zipfile.ZIP_STORED, "no CDXJ index"),
        ("index.cdxj", zipfile.ZIP_DEFLATED, "cannot be read by range"),
    ],
)
def test_unreadable_archive_fails_job(spark, tmp_path, index_name, method, complaint):
    write_external_archive(tmp_path / "one.wacz", index_name, method)
    with pytest.raises(Exception, match=complaint):
        web_archives.read_index(
            web_archives.find_archives(spark, str(tmp_path))
        ).collect()


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(
        plans.archived_pages(spark, sample_dir).select(*REPORT_COLUMNS),
        build_expected_report(pages),
    )
