"""Read WARC records directly from WACZ packages using byte-range requests.

:func:`read_index` parses each package's ZIP directory and CDXJ indexes into a DataFrame of record
locations. The index can be filtered or joined before :func:`read_records` fetches only the remaining
records. Large packages are split across tasks, and packages are never extracted.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hexloom.llm.arrays import run_offsets
from hexloom.llm.stores import open_filesystem
from hexloom.llm.tasks import Batches, Columns, map_batches, numbers
from hexloom.llm.warc_records import GZIP_WINDOW_BITS, parsed_record
from hexloom.llm.zip_directory import (
    STORED,
    ArchiveError,
    content,
    content_offset,
    decompress_chunks,
    members,
    read_range,
)
from hexloom.operators.joins import with_group_totals

_INDEX_SCHEMA = "package string, url string, timestamp string, mime string, digest string, position long, length long"
_RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, url string, date string, page_id long,"
    " payload_digest string, payload binary"
)

# Records starting in the same fixed-size byte range go to one task and share a request unless split by a large gap.
_STRETCH_BYTES, _GAP_BYTES = 1 << 21, 1 << 16
_BATCH_ROWS = 1000
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, adding its URI to any ``ArchiveError`` raised."""
    filesystem, path = open_filesystem(uri)
    try:
        with filesystem.open_input_file(path) as source:
            yield source
    except ArchiveError as error:
        raise ArchiveError(f"{uri}: {error}") from error


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_index_entries(uri: str, source: pa.NativeFile) -> Iterator[tuple]:
    zip_members = members(source)

    @cache
    def locate_archive(filename: str) -> tuple[int, int]:
        archive = zip_members.get(f"archive/{filename}")
        if archive is None or archive.method != STORED:
            raise ArchiveError(
                f"The archive {filename} is missing or not stored as it is"
            )
        return content_offset(source, archive), archive.length

    index_names = [
        name
        for name in zip_members
        if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
    ]
    if not index_names:
        raise ArchiveError("The package has no CDXJ index")
    for name in index_names:
        chunks = content(source, zip_members[name])
        for line in _iter_lines(
            decompress_chunks(chunks, GZIP_WINDOW_BITS)
            if name.endswith(".gz")
            else chunks
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            try:
                _, timestamp, entry_json = line.decode().split(" ", 2)
                entry = json.loads(entry_json)
                filename, offset, length = (
                    str(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
            except (KeyError, TypeError, ValueError) as error:
                raise ArchiveError(
                    f"A line of {name} does not locate a record: {error!r}"
                ) from error
            archive_start, archive_size = locate_archive(filename)
            if not 0 <= offset < offset + length <= archive_size:
                raise ArchiveError(f"The index points outside {filename}")
            yield uri, entry.get("url"), timestamp, entry.get("mime"), entry.get(
                "digest"
            ), archive_start + offset, length


def _read_indexes(batches: Batches) -> Columns:
    for uri in (uri for batch in batches for uri in batch["package"].to_pylist()):
        with _open_package(uri) as source:
            for entries in batched(_iter_index_entries(uri, source), _BATCH_ROWS):
                yield tuple(zip(*entries))


def _fetch_byte_ranges(
    source: pa.NativeFile, starts: np.ndarray, stops: np.ndarray
) -> Iterator[list[bytes]]:
    """Read sorted byte ranges, coalescing nearby ones, and yield a list of raw records per request."""
    group_ids = np.cumulative_sum(
        starts[1:] - stops[:-1] > _GAP_BYTES, include_initial=True
    )
    for lo, hi in pairwise(run_offsets(group_ids, starts // _STRETCH_BYTES)):
        base_offset = int(starts[lo])
        buffer = read_range(source, base_offset, int(stops[lo:hi].max()) - base_offset)
        yield [
            buffer[start - base_offset : stop - base_offset]
            for start, stop in zip(starts[lo:hi], stops[lo:hi])
        ]


def _read_records(batches: Batches) -> Columns:
    for batch in batches:
        packages, starts, lengths = numbers(batch, "package", "position", "length")
        for rows in (slice(*bounds) for bounds in pairwise(run_offsets(packages))):
            with _open_package(packages[rows.start]) as source:
                for raw_records in _fetch_byte_ranges(
                    source, starts[rows], starts[rows] + lengths[rows]
                ):
                    yield tuple(zip(*map(parsed_record, raw_records)))


def _repartition_for_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count, since the rows are tiny but each triggers significant I/O."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *map(F.expr, keys),
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the WACZ files in ``folder``, returning their URIs in a ``package`` column."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.wacz", recursiveFileLookup="true")
        .load(folder)
    )
    return files_df.select(col("_metadata.file_path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record of each distinct, non-null ``package``.

    Rows include ``url``, ``timestamp``, ``mime`` and ``digest`` from the index, plus the record's ``position`` and
    ``length`` in the package. Indexes may be uncompressed, deflated or gzipped. A corrupt package fails the job
    with an :class:`~hexloom.llm.zip_directory.ArchiveError` that names it, so records are never silently dropped.
    """
    uris_df = _repartition_for_reads(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    return map_batches(uris_df, _read_indexes, _INDEX_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the :class:`~hexloom.llm.warc_records.WarcRecord` for each index row.

    Rows with a null ``package``, ``position`` or ``length`` are skipped. Duplicate rows produce duplicate
    records, large records are read in full, an empty index returns no rows, and other columns are ignored.
    """
    locations_df = index_df.select("package", "position", "length").dropna()
    partitioned_df = _repartition_for_reads(
        locations_df, "package", f"position div {_STRETCH_BYTES}"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("package", "position"),
        _read_records,
        _RECORD_SCHEMA,
    )


def with_response_columns(records_df: DataFrame, **columns: str) -> DataFrame:
    """Add columns by evaluating SQL expressions on each record or, for a revisit, on the response it refers to.

    The columns are null for revisits whose response is missing from the input. ``records_df`` is scanned twice.
    """
    keyed_df = records_df.withColumn(
        "_response", coalesce("refers_to_record", "record_id")
    )
    aggregations = {
        name: ("max", f"IF(record_type = 'revisit', NULL, {expr})")
        for name, expr in columns.items()
    }
    return with_group_totals(keyed_df, ["_response"], "record_id", **aggregations).drop(
        "_response"
    )
