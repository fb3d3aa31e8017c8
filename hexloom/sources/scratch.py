"""Stage intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable
from contextlib import suppress
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession

from hexloom.functions.sql import named
from hexloom.session import default_settings, is_local
from hexloom.sources.files import RunScopedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# A staged DataFrame's shuffle files are never reused, so remove them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staged_folders: set[RunScopedFolder] = set()
_scoped_folders: ContextVar[list[RunScopedFolder]] = ContextVar("made_here")


def compression_options(spark: SparkSession) -> dict[str, str]:
    """Return write options for chain data. The codec defaults to Zstandard, which halves hex text; Snappy cannot."""
    return WRITE_OPTIONS | {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd",
        "parquet.compression.codec.zstd.level": "1",
        # Hashes and payloads overflow any dictionary, so use a small page to fall back to plain encoding early.
        "parquet.dictionary.page.size": str(64 << 10),
    }


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="hexloom-")


def shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder in ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = _local_temp_folder()
    return f"{root.rstrip('/')}/hexloom-{sc.applicationId}"


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a new subfolder of the shared folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{shared_folder(spark)}/tables-{uuid4().hex}"
    )


def scratch_folder(spark: SparkSession, lasting: bool = False) -> RunScopedFolder:
    """Return a new shared subfolder, removed at exit or, unless ``lasting`` is set, by :func:`stage_with_cleanup`."""
    folder = RunScopedFolder(
        spark, shared_folder(spark), "lasting-" if lasting else "stage-"
    )
    _staged_folders.add(folder)
    if not lasting:
        _scoped_folders.get([]).append(folder)
    return folder


def _remove_staged_folder(folder: RunScopedFolder) -> None:
    if folder in _staged_folders:
        folder.remove()
        _staged_folders.discard(folder)


class Staged:
    """A DataFrame materialized as Parquet to truncate its lineage and allow reuse without recomputation.

    ``metrics`` are aggregates observed during the write, without an extra scan. The files are
    removed by :meth:`discard`, on leaving a ``with`` block, or otherwise at program exit.
    """

    def __init__(
        self, df: DataFrame, read_with: SparkSession | None = None, **metrics: str
    ):
        spark = read_with or df.sparkSession
        observation = Observation()
        self._folder = scratch_folder(spark)
        observed_df = df.observe(observation, *named(**metrics)) if metrics else df
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            observed_df.write.options(**self._write_options(spark)).parquet(
                self._folder.path
            )
        self.metrics = observation.get if metrics else {}
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def _write_options(self, spark: SparkSession) -> dict[str, str]:
        return WRITE_OPTIONS

    def discard(self) -> None:
        _remove_staged_folder(self._folder)

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *error) -> None:
        self.discard()


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back; lazy results may depend on it until program exit."""
    return Staged(df).rows


def stage_with_cleanup(build_fn: Callable[..., DataFrame], *args) -> Staged:
    """Stage the result of ``build_fn(*args)``, then remove the intermediate results staged while building it."""
    intermediate_folders: list[RunScopedFolder] = []
    try:
        token = _scoped_folders.set(intermediate_folders)
        try:
            result_df = build_fn(*args)
        finally:
            _scoped_folders.reset(token)
        return Staged(result_df)
    finally:
        for folder in intermediate_folders:
            _remove_staged_folder(folder)


@atexit.register
def _remove_staged_folders() -> None:
    """Remove any remaining staged folders, unless the JVM has already shut down."""
    with suppress(Py4JError, OSError):
        while _staged_folders:
            _staged_folders.pop().remove()
