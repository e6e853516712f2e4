"""Versioned results that are replaced atomically.

Each version is a new folder of plain files, committed by writing a small numbered pointer file
last. A job that fails midway therefore leaves the previous version in place. Nothing is overwritten
or deleted. Each result supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from netsieve.session import new_work_dir
from netsieve.sources.filesystem import FileSystem, glob_escaped
from netsieve.sources.logs import BatchLog


class Version(NamedTuple):
    """Version metadata. Tables also record a ``schema`` and, optionally, the last merged log batch."""

    folder: str
    schema: dict | None = None
    batch_id: int | None = None


class VersionedFolder:
    """A folder whose content is replaced by publishing a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return not self._is_unused(0)

    def latest_version(self) -> Version:
        if not (n_versions := self._n_versions()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return Version(
            **json.loads(self._files.read_text(self._pointer(n_versions - 1)))
        )

    def latest_folder(self) -> str:
        """Return the path of the latest version, for tools that read the files directly."""
        return f"{self.path}/{self.latest_version().folder}"

    def publish(
        self,
        write: Callable[[str], None],
        schema: dict | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Call ``write`` with a new folder path, then commit that folder as the latest version."""
        version_num = self._n_versions()
        version = Version(
            f"v{version_num:08d}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}", schema, batch_id
        )
        write(f"{self.path}/{version.folder}")
        self._files.create(self._pointer(version_num), json.dumps(version._asdict()))

    def _n_versions(self) -> int:
        """Count versions by binary search instead of listing; pointer numbers have no gaps."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=self._is_unused)

    def _is_unused(self, version_num: int) -> bool:
        return not self._files.exists(self._pointer(version_num))

    def _pointer(self, version_num: int) -> str:
        return f"{self.path}/_versions/{version_num:08d}.json"


class ResultTable(VersionedFolder):
    """A versioned table that is fully replaced on each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self._format = file_format
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        version = self.latest_version()
        schema = StructType.fromJson(version.schema)
        folder = glob_escaped(f"{self.path}/{version.folder}")
        return self.spark.read.load(folder, self._format, schema, **self._options)[
            schema.names
        ]

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        writer = df.write.format(self._format).options(**self._options)
        self.publish(
            writer.partitionBy(*partition_by).save, df.schema.jsonValue(), batch_id
        )
        return self.read()


class Results:
    """A job's output folder for tables, logs, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_work_dir(spark)

    def table(self, name: str) -> ResultTable:
        return ResultTable(self.spark, f"{self.folder}/{name}")

    def log(
        self, name: str, keys: Sequence[str] = (), day: Column | None = None
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", keys, day)

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table or log."""
        log = self.log(name)
        return log.read() if log.exists() else self.table(name).read()
