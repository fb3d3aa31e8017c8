"""Write web pages to WACZ packages: ZIP files containing a WARC file and an index of its records.

Tasks write directly to the target file system. Within a run, package names and contents depend only on
the task's partition, and a package gets its final name only when complete, so task retries are idempotent.
"""

import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hexloom.functions.sql import named, record
from hexloom.llm.stores import to_arrow_uri, open_filesystem
from hexloom.llm.tasks import Batches, Columns, map_batches
from hexloom.llm.warc_records import (
    IDENTICAL_PAYLOAD,
    PAGE_ID_FIELD,
    serialize_record,
    payload_digest,
)
from hexloom.sources.files import Folder
from hexloom.sources.scratch import stage

PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000
PLACEHOLDER_URL = "about:blank"

_WARC_NAME = "data.warc.gz"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_PATH_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#]*)/?([^#]*)")


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else PLACEHOLDER_URL


def _cdx_sort_key(uri: str) -> str:
    """Return the SURT-style CDX sort key: the URI with its host labels reversed."""
    match = _HOST_PATH_PATTERN.match(uri.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
        if match
        else uri.lower()
    )


def _build_warc_record(page: dict, uri: str, digest: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{UUID(page['record'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(warc_headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<{UUID(original['record'], version=3).urn}>",
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(warc_headers | revisit_headers, http_headers.encode())


def _add_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write an uncompressed ZIP member and return its entry for the package manifest."""
    digest = sha256()
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = package.getinfo(path).file_size
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    sink: pa.NativeFile, pages: Iterator[dict], captured_at: datetime, max_bytes: int
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            uri = _encode_uri(page["url"])
            digest = payload_digest(page["payload"])
            yield (raw_record := _build_warc_record(page, uri, digest, date))
            entry = {
                "url": uri,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
            }
            entry |= {
                "digest": digest,
                "offset": offset,
                "length": len(raw_record),
                "filename": _WARC_NAME,
            }
            index_lines.append(
                f"{_cdx_sort_key(uri)} {cdx_timestamp} {json.dumps(entry)}"
            )
            page_lines.append(json.dumps({"url": uri, "ts": date}))
            offset += len(raw_record)
            if offset >= max_bytes or len(index_lines) >= PACKAGE_RECORDS:
                return

    with zipfile.ZipFile(sink, "w") as package:
        resources = [_add_zip_member(package, f"archive/{_WARC_NAME}", iter_records())]
        for path, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            resources.append(
                _add_zip_member(package, path, ["\n".join([*lines, ""]).encode()])
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _add_zip_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _write_packages(
    batches: Batches, folder_uri: str, run: str, captured_at: datetime, max_bytes: int
) -> Columns:
    task_context, (filesystem, folder) = TaskContext.get(), open_filesystem(folder_uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for package_number, first_page in enumerate(pages):
        filename = f"{run}-{task_context.partitionId():05}-{package_number:04}.wacz"
        temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            record_count = _write_package(
                sink, chain([first_page], pages), captured_at, max_bytes
            )
        filesystem.move(temp_path, f"{folder}/{filename}")
        yield [f"{folder_uri}/{filename}"], [record_count]


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``record`` ID and, for revisits, the ``original`` it duplicates.

    Digests are salted to avoid skew from duplicate payloads. Only the first page of each salt bucket is
    compared across buckets to select the original.
    """
    num_salts = pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted_df = pages_df.selectExpr(
        f"{record(unnamed='page_id IS NULL', id='bigint(page_id)', url='url')} AS page",
        "binary(coalesce(html, '')) AS payload",
        "unhex(sha2(coalesce(html, ''), 256)) AS digest",
        f"pmod(xxhash64(page_id, url), {num_salts}) AS salt",
    )
    first_per_salt_df = salted_df.groupBy("digest", "salt").agg(
        *named(page="min(page)")
    )
    originals_df = first_per_salt_df.selectExpr(
        "digest", "salt", "min(page) OVER (PARTITION BY digest) AS first"
    )
    ranked_df = salted_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY digest, salt ORDER BY page) AS nth"
    )
    original_expr = record(
        record="md5(concat(hex(digest), to_json(first), 1))", url="first.url"
    )
    revisit_condition = (
        f"length(payload) >= {min_revisit_bytes} AND NOT (page = first AND nth = 1)"
    )
    return ranked_df.join(originals_df, ["digest", "salt"]).selectExpr(
        "page.id AS page_id",
        "page.url",
        "payload",
        "md5(concat(hex(digest), to_json(page), nth)) AS record",
        f"IF({revisit_condition}, {original_expr}, NULL) AS original",
    )


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to new packages in ``folder``.

    Returns the URI (``package``) and record count (``records``) of each package. Payloads are UTF-8 HTML. Those
    of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a response and
    the rest as revisits referring to it. The folder must be accessible to both Spark and PyArrow.

    Null HTML is treated as empty, null or empty URLs become ``about:blank``, and invalid URI characters are
    percent-encoded. Null IDs sort last. Duplicate rows are handled like any other duplicate payload.
    Large pages are never split or truncated. Empty input writes no packages. Other columns are ignored.
    """
    folder_uri = Folder(pages_df.sparkSession, folder).uri
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    to_arrow_uri(folder_uri)  # Fail fast on an unsupported file system.
    writer_args = folder_uri, uuid4().hex, captured_at_utc, package_bytes
    records_df = _with_revisit_targets(pages_df, min_revisit_bytes)
    return stage(
        map_batches(
            records_df, _write_packages, "package string, records long", *writer_args
        )
    )
