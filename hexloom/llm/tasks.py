"""Running this package's NumPy kernels inside Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hexloom
from hexloom.llm.arrays import lengths_to_offsets, portions, run_offsets
from hexloom.operators.joins import scanned_bytes
from hexloom.session import set_conf_defaults
from hexloom.sources.scratch import scratch_folder

# A kernel needs some multiple of its batch in memory, so batches are limited by bytes, not only by rows.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

# Spark gives a scan task no less than this, unless the files are smaller.
_MIN_SCAN_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    root = Path(hexloom.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as package:
        for module in root.rglob("*.py"):
            package.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, lasting=True)
    folder.publish(f"{folder.name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")


def map_batches(
    frame: DataFrame,
    kernel: Callable[..., Columns],
    schema: str | StructType,
    *arguments,
) -> DataFrame:
    """Run ``kernel(batches, *arguments)`` on each partition. It yields columns in the order of ``schema``."""
    _ship_package(frame.sparkSession)
    set_conf_defaults(frame.sparkSession, BATCH_SETTINGS)
    result = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = frame.columns
    fields = to_arrow_schema(result)

    def run(batches: Batches) -> Batches:
        for columns in kernel(
            (batch.rename_columns(names) for batch in batches if batch.num_rows),
            *arguments,
        ):
            arrays = [
                column if isinstance(column, pa.Array) else pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.record_batch(arrays, names=fields.names)
        # Workers are reused, and would hold on to the most that any kernel ever took.
        pa.default_memory_pool().release_unused()

    run.__name__ = kernel.__name__.lstrip("_")
    # Spark looks the input columns up by name, and would take a dot in one for a field of a struct.
    return frame.toDF(*(f"_{place}" for place in range(len(names)))).mapInArrow(
        run, result
    )


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """A table of files, dealt out by ``key`` if it is too small for its scan to keep all cores busy."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    is_tiny = (
        scanned_bytes(table) < cores * _MIN_SCAN_BYTES
        and len(table.inputFiles()) < cores
    )
    return table.repartition(cores, key).sortWithinPartitions(key) if is_tiny else table


def strings(texts: pa.Array) -> list[str]:
    """Texts as Python strings. Null is empty, and bytes that are no valid UTF-8 become U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the offsets between them. Null is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`flat_values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_by_text_size(batch: pa.RecordBatch, column: str, max_bytes: int) -> Batches:
    """Slices of a batch whose texts are small enough to stay in the processor's cache; a row counts 64 bytes more."""
    for rows in portions(np.diff(flatten_bytes(batch[column])[1]) + 64, max_bytes):
        yield batch[rows]


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-cut batches that are sorted by numeric keys so that no group is split; each comes with its groups' offsets."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        offsets = run_offsets(*numbers(batch, *keys))[:-1]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        unfinished = [batch[offsets[-1] :]]
    for batch in unfinished:
        yield batch, np.array([0, batch.num_rows])
