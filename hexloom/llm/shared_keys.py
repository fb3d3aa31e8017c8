"""Find rows with duplicate keys in a single skew-resistant shuffle.

Most keys in a corpus (shingles, anchors) occur once, while a few hot keys occur everywhere. A task that sees a
key twice already knows it is a duplicate. It sends only one of those rows to the key's partition, to match rows
from other tasks, and salts the rest. A task's input order must therefore be deterministic, or a retry after
executor loss would partition the rows differently.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ALONE, FIRST, LATER = 0, 1, 2


class KeyTracker:
    """Track duplicates among the keys emitted by one task."""

    def __init__(self):
        self._announced = np.empty(0, dtype=np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the ``sighting`` column (``ALONE``, ``FIRST`` or ``LATER``) for the next batch of keys."""
        keys = pd.Index(keys)
        already_seen = keys.duplicated() | keys.isin(self._announced)
        self._announced = keys[already_seen].unique()
        return np.select(
            [already_seen, keys.isin(self._announced)], [LATER, FIRST], ALONE
        ).astype(np.int8)


def filter_duplicate_keys(df: DataFrame, key: str, salt_columns: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once, and drop the ``sighting`` column."""
    salted = df.selectExpr(
        "*", f"IF(sighting = {LATER}, hash({salt_columns}), NULL) AS detour"
    )
    counted = salted.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {key}, detour) AS met"
    )
    return counted.where(f"sighting != {ALONE} OR met > 1").drop(
        "sighting", "detour", "met"
    )
