"""Append-only tables stored as plain Parquet, partitioned by batch and day."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsieve.operators.skew import latest
from netsieve.small_tables import collect_small_table
from netsieve.sources.filesystem import FileSystem, glob_escaped

BATCH = "batch_id"
DAY = "event_day"
IS_REMOVED = "is_removed"


class BatchLog:
    """A single-writer table partitioned as ``batch_id=N/event_day=D``.

    ``day`` computes a row's date, so Spark can prune partitions that a batch does not touch. If
    ``keys`` are given, reads return each key's row from its latest batch. Keys must determine the day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        day: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._day = day
        self._files = FileSystem(spark, path)
        self._description = f"{path}/_table.json"

    def exists(self) -> bool:
        return self._files.exists(self._description)

    def has_batch(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def append(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df`` plus tombstones for the keys in ``removed``, and return ``df`` as stored.

        The batch is written to a staging folder and committed by renaming it, as Spark does with
        streaming checkpoints. Replaying an already committed batch does not write it again.
        """
        if self.has_batch(batch_id + 1):
            raise ValueError(
                f"{self.path} is ahead of batch {batch_id}: wrong stream checkpoint?"
            )
        if not self.exists():
            metadata = {"schema": df.schema.jsonValue(), "keys": self._keys}
            self._files.create(self._description, json.dumps(metadata))
        if not self.has_batch(batch_id):
            if removed is not None:
                tombstones = removed.withColumn(IS_REMOVED, F.lit(True))
                df = df.unionByName(tombstones, allowMissingColumns=True)
            staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
            if self._day is None:
                df.write.parquet(staging_path)
            else:
                by_day = df.withColumn(DAY, self._day).hint("rebalance", DAY)
                by_day.write.parquet(staging_path, partitionBy=DAY)
            self._files.publish(staging_path, self._folder(batch_id))
        return self._current(self._folder(batch_id), F.lit(True))

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally restricted by a partition filter."""
        return self._current(
            self.path, F.lit(True) if partition_filter is None else partition_filter
        )

    def on_days_of(self, df: DataFrame, before: int) -> DataFrame:
        """Read the day partitions that ``df`` touches, from batches with an id below ``before``.

        ``df`` must have the same schema as the log.
        """
        if not self.exists():
            return df.limit(0)
        days = [
            day
            for (day,) in collect_small_table(df.select(self._day).distinct(), "days")
        ]
        return self.read(F.col(DAY).isin(days) & (F.col(BATCH) < before))

    def since_first_day_of(self, df: DataFrame, before: int) -> DataFrame:
        """Like ``on_days_of``, but read all partitions from the earliest day in ``df`` onward."""
        if not self.exists():
            return df.limit(0)
        first_day = F.lit(df.agg(F.min(self._day)).first()[0])
        return self.read((F.col(DAY) >= first_day) & (F.col(BATCH) < before))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _current(self, folder: str, partition_filter: Column) -> DataFrame:
        metadata = json.loads(self._files.read_text(self._description))
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        internal_fields = StructType.fromDDL(
            f"{IS_REMOVED} boolean, {BATCH} long, {DAY} date"
        )
        reader = self.spark.read.schema(StructType([*schema, *internal_fields]))
        df = reader.parquet(glob_escaped(folder)).filter(partition_filter)
        if keys:
            df = latest(df, keys, [BATCH], df.drop(*keys).columns).filter(
                F.isnull(IS_REMOVED)
            )
        return df[schema.names]
