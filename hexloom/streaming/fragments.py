"""The static side of a decoding stream's join, refreshed between micro-batches."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame

from hexloom.operators import decoding
from hexloom.operators.joins import MeasuredFrame, scanned_bytes
from hexloom.sources.lake import Lake


class RefreshingLayouts:
    """A cache of the layouts parsed from a lake's ``method`` or ``event`` fragments, shareable across streams.

    A static DataFrame in a streaming query keeps its initial file listing, so each micro-batch uses this cache
    instead. Each access costs one file listing, and the ABIs are reparsed only if the files have changed.
    """

    def __init__(self, lake: Lake, catalogue: str):
        self._lake = lake
        self._catalogue = catalogue
        self._lock = Lock()
        self._files: tuple[frozenset[str], int] | None = None
        self._latest: MeasuredFrame | None = None
        self._users: Counter[MeasuredFrame] = Counter()

    @contextmanager
    def current(self) -> Iterator[DataFrame]:
        """Yield the layouts of all available fragments. They stay valid within the context, even after a refresh."""
        with self._lock:
            self._lake.refresh(self._lake.settings.fragment_source(self._catalogue))
            fragments_df = self._lake.fragments(self._catalogue)
            file_state = frozenset(fragments_df.inputFiles()), scanned_bytes(
                fragments_df
            )
            # Changes cannot be detected for tables that are not file-based, so always reload those.
            if file_state != self._files or not file_state[0]:
                self._latest = MeasuredFrame(
                    decoding.layouts(fragments_df, decoding.CATALOGUES[self._catalogue])
                )
                self._files = file_state
            layouts = self._latest
            self._users[layouts] += 1
        try:
            yield layouts.rows
        finally:
            with self._lock:
                self._users[layouts] -= 1
                for stale in [
                    cached
                    for cached, ref_count in self._users.items()
                    if not ref_count and cached is not self._latest
                ]:
                    del self._users[stale]
                    stale.discard()
