"""Web archive read and write tests. All pages and records defined here are synthetic; some are deliberately corrupt."""

import gzip
import io
import json
import zipfile
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from hexloom.llm.archive_reader import list_packages, read_index, read_records
from hexloom.llm.archive_writer import write_packages
from hexloom.llm.jobs import archived_pages
from hexloom.llm.stores import to_arrow_uri
from hexloom.llm.warc_records import serialize_record, parsed_record, payload_digest
from hexloom.llm.zip_directory import ArchiveError, content, content_offset, members
from tests.llm.support import row_counts, table

PAGE_SCHEMA = "page_id long, url string, html string"
FILES = {
    "archive/a.warc": b"stored " * 50,
    "indexes/é.cdx": b"deflated " * 400_000,
    "empty": b"",
}


def zip_files(files: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in files.items():
            archive.writestr(
                name,
                data,
                (
                    zipfile.ZIP_STORED
                    if name.startswith("archive/")
                    else zipfile.ZIP_DEFLATED
                ),
            )
    return buffer.getvalue()


def unzip_files(archive: bytes) -> dict[str, bytes]:
    source = pa.BufferReader(archive)
    return {
        name: b"".join(content(source, member))
        for name, member in members(source).items()
    }


def reference_records(pages: list[tuple]) -> Counter:
    records, first_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        records[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
        first_id_by_payload.setdefault(payload, page_id)
    return records


@pytest.mark.parametrize(
    "comment",
    [b"", b"PK\x05\x06" + bytes(30), b"x" * 0xFFFF],
    ids=["none", "decoy", "longest"],
)
@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_directories(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    archive = zip_files(FILES, comment)
    assert (b"PK\x06\x06" in archive) == zip64
    assert unzip_files(archive) == FILES
    assert unzip_files(zip_files({}, comment)) == {}


def test_supports_member_count_above_standard_zip_limit():
    assert (
        len(
            members(
                pa.BufferReader(zip_files({f"archive/{i}": b"" for i in range(66_000)}))
            )
        )
        == 66_000
    )


@pytest.mark.parametrize(
    "damage", [lambda data: b"", lambda data: data[:-5], lambda data: data[40:]]
)
def test_rejects_corrupt_zip_file(damage):
    with pytest.raises(ArchiveError):
        unzip_files(damage(zip_files(FILES)))


@pytest.mark.parametrize("name", ["archive/a.warc", "indexes/é.cdx"])
@pytest.mark.parametrize("place", [0, 100])
def test_detects_corrupt_byte_in_member(name, place):
    archive = bytearray(zip_files(FILES))
    source = pa.BufferReader(bytes(archive))
    archive[content_offset(source, members(source)[name]) + place] ^= 0x5A
    with pytest.raises(ArchiveError):
        unzip_files(bytes(archive))


@pytest.mark.parametrize(
    "line",
    [b"cut", b"key 2024 {}", b'key 2024 {"filename": "a", "offset": 2, "length": -1}'],
)
def test_corrupt_index_error_includes_package_name(spark, tmp_path, line):
    (tmp_path / "damaged.wacz").write_bytes(
        zip_files({"archive/a": b"record", "indexes/index.cdxj": line})
    )
    with pytest.raises(PythonException, match="ArchiveError: .*damaged.wacz: "):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_digest_check_is_case_insensitive():
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": payload_digest(b"payload").swapcase(),
    }
    assert parsed_record(serialize_record(headers, b"payload")).payload == b"payload"


def test_rejects_corrupt_record():
    compressed = serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": payload_digest(b"payload")},
        b"payload",
    )
    uncompressed = gzip.decompress(compressed)
    assert (
        parsed_record(compressed).payload
        == parsed_record(uncompressed).payload
        == b"payload"
    )
    for corrupt_record in (
        compressed[:-9],
        uncompressed[:-6],
        uncompressed[1:],
        uncompressed.replace(b"payload", b"paylord"),
    ):
        with pytest.raises(ArchiveError):
            parsed_record(corrupt_record)


def test_reads_third_party_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    )
    record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"

    def make_index_line(filename: str, offset: int, record_bytes: bytes) -> bytes:
        entry = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record_bytes)),
        }
        return f"key 2024 {json.dumps(entry)}\n".encode()

    files = {
        "indexes/one.cdx": b"!meta 0 {}\n"
        + make_index_line("plain.warc", 100_000, record),
        "indexes/two.cdx.gz": gzip.compress(make_index_line("plain.warc", 0, record))
        + gzip.compress(make_index_line("b.warc.gz", 0, gzip.compress(record))),
        "archive/plain.warc": record.ljust(100_000) + record,
        "archive/b.warc.gz": gzip.compress(record),
    }
    (tmp_path / "a crawl.wacz").write_bytes(zip_files(files))
    records = read_records(read_index(list_packages(spark, str(tmp_path)))).selectExpr(
        "url", "string(payload)"
    )
    assert row_counts(records) == Counter({("http://a.example/", "hi"): 3})

    (tmp_path / "unindexed.wacz").write_bytes(zip_files({"archive/plain.warc": record}))
    with pytest.raises(
        PythonException, match="unindexed.wacz: The package has no CDXJ index"
    ):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_writes_valid_wacz_without_deduplicating_small_payloads(spark, tmp_path):
    rows = [
        (
            page_id,
            f"https://www.a.example/{page_id}",
            ("tiny", "a larger page")[page_id % 2],
        )
        for page_id in range(20)
    ]
    out_dir = tmp_path / "new folder"
    capture_time = datetime(2024, 2, 1, tzinfo=UTC)
    packages = write_packages(
        table(spark, rows, PAGE_SCHEMA),
        str(out_dir),
        5,
        capture_time,
        package_bytes=1000,
    )
    assert sum(row.records for row in packages.collect()) == 20
    assert len(list(out_dir.iterdir())) == packages.count() > 3
    warc_bytes = b""
    for path in out_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").startswith(b"example,a)/")
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert warc_bytes.count(b"WARC-Date: 2024-02-01T00:00:00Z") == 20
    assert (
        warc_bytes.count(b"WARC-Refers-To-Target-URI: https://www.a.example/1\r\n") == 9
    )
    assert (warc_bytes.count(b"tiny"), warc_bytes.count(b"a larger page")) == (10, 1)

    (record,) = read_records(read_index(packages).filter("url LIKE '%/4'")).collect()
    assert (record.page_id, record.payload) == (4, b"tiny")


@pytest.mark.parametrize("empty", [False, True])
def test_edge_case_rows_round_trip(spark, tmp_path, empty):
    rows = [
        (5, None, None),
        (3, "", ""),
        (-1, "http://a.example/é \r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n😀"),
    ]
    rows += [(9, "u", "é" * 3_000_000), (0, "u", "zero"), (0, "u", "other")]
    rows += [(7, "u", "twice")] * 2 + [(None, "u", "twice"), (None, None, "nameless")]
    rows += [(page_id, "u", "crowd") for page_id in range(100, 400)]
    rows = [] if empty else rows
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert row_counts(archived_pages(spark, str(tmp_path))) == reference_records(rows)


def test_sample_pages_round_trip(spark, data_dir, sample_rows):
    pages = [tuple(page.values()) for page in sample_rows("pages")]
    assert row_counts(archived_pages(spark, data_dir)) == reference_records(pages)


def test_translates_or_rejects_hadoop_uri_schemes():
    assert to_arrow_uri("s3a://made-up/a.blob.wacz") == "s3://made-up/a.blob.wacz"
    assert (
        to_arrow_uri("wasbs://box@made-up.blob.core.windows.net/a")
        == "abfss://box@made-up.dfs.core.windows.net/a"
    )
    assert [to_arrow_uri(uri) for uri in ("file:/a", "/a:b")] == ["file:/a", "/a:b"]
    with pytest.raises(ValueError, match="not at ftp:"):
        to_arrow_uri("ftp://made-up/a")


def test_read_records_skips_index_rows_with_nulls_and_keeps_duplicates(spark, tmp_path):
    index = read_index(
        write_packages(
            table(spark, [(1, "http://a.test/", "page")], PAGE_SCHEMA), str(tmp_path)
        )
    )
    edge_case_index = index.selectExpr(
        "package", "explode(array(position, position, NULL)) AS position", "length"
    )
    assert [row.payload for row in read_records(edge_case_index).collect()] == [
        b"page"
    ] * 2
