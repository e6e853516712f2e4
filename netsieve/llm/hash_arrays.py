"""Numeric lookup tables keyed by 64-bit hash, stored as sorted shards that tasks load one by one.

Spark writes the sorted entries to files in the shared directory and distributes them to the
executors. The arrays are never collected or broadcast, so they can be of any size.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from netsieve.llm.batches import concat_ranges
from netsieve.llm.steps import save

ENTRIES_PER_SHARD = 1_000_000
# Size limit of the per-task shard cache. Shards that do not fit are reloaded on every lookup.
MAX_KEPT_BYTES = 128 * 2**20

_COLUMNS = ["hash", "table", "value"]


@dataclass(frozen=True)
class HashArrays:
    """Multiple hash-to-value lookup tables, merged and partitioned into the files in ``shards``."""

    n_tables: int
    shards: tuple[str, ...]
    max_kept_bytes: int
    _kept: dict[str, list[np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def store(
        cls,
        entries: DataFrame,
        n_tables: int,
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ) -> "HashArrays":
        """Write already materialised ``entries`` to shards sorted by hash.

        Each row has a long ``hash``, a zero-based ``table`` index and a ``value``.
        """
        n_shards = -(-entries.count() // entries_per_shard)
        partitioned = (
            entries.repartitionByRange(n_shards, "hash")
            if n_shards > 1
            else entries.coalesce(1)
        )
        files = sorted(
            save(partitioned.sortWithinPartitions("hash")[_COLUMNS]).inputFiles()
        )
        for file in files:
            entries.sparkSession.sparkContext.addFile(file)
        return cls(n_tables, tuple(map(posixpath.basename, files)), MAX_KEPT_BYTES)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each table's value for each of the ascending hash ``keys``, or zero if missing."""
        result = np.zeros((self.n_tables, len(keys)))
        for hashes, tables, values in self._loaded():
            low = keys.searchsorted(hashes[0])
            high = keys.searchsorted(hashes[-1], "right")
            starts = hashes.searchsorted(keys[low:high])
            n_matches = hashes.searchsorted(keys[low:high], "right") - starts
            indices = concat_ranges(starts, n_matches)
            result[tables[indices], np.repeat(np.arange(low, high), n_matches)] = (
                values[indices]
            )
        return result

    def _loaded(self) -> Iterator[list[np.ndarray]]:
        n_bytes = 0
        for name in self.shards:
            shard = self._kept.get(name) or _read_arrays(name)
            n_bytes += sum(column.nbytes for column in shard)
            if n_bytes <= self.max_kept_bytes:
                self._kept[name] = shard
            if len(shard[0]):
                yield shard


def _read_arrays(name: str) -> list[np.ndarray]:
    with pq.ParquetFile(SparkFiles.get(name)) as file:
        return [
            column.to_numpy()
            for column in file.read(_COLUMNS, use_threads=False).columns
        ]
