"""A store of config snapshots, keyed by network and snapshot name."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.operators import skew
from netsieve.schemas import SCHEMAS
from netsieve.session import materialize
from netsieve.small_tables import collect_small_table, create_small_df
from netsieve.sources.filesystem import glob_escaped
from netsieve.sources.results import ResultTable

SNAPSHOT_KEY = ["network", "snapshot"]

_MAX_SHARDS = 256
_FILE_SCHEMA = f"{SCHEMAS['config_files']}, load string, shard int"


def matches_snapshot(network: str | None, snapshot: str | None) -> Column:
    """Build a predicate on network and snapshot name. None matches any value."""
    predicate = F.lit(True)
    for column, value in zip(SNAPSHOT_KEY, (network, snapshot), strict=True):
        if value is not None:
            predicate &= F.col(column) == value
    return predicate


class SnapshotStore:
    """Config texts in Parquet, with a catalog that maps each snapshot to the load containing it.

    Each save writes a new load and commits the catalog last, so snapshots are replaced atomically.
    Partitioning by snapshot would create millions of small files. Instead, each load is sharded
    by network and sorted by snapshot key, so a lookup reads a single shard.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.catalog = ResultTable(spark, f"{folder}/catalog")
        self._texts = f"{folder}/texts"

    def save(self, files: DataFrame, manifest: DataFrame | None = None) -> None:
        """Upsert each snapshot's latest upload, unless it or a later one is already stored.

        ``manifest`` lists uploads (network, snapshot, uploaded_at) to include even without files.
        """
        updates = materialize(self._newer_uploads(files, manifest))
        n_bytes, n_files = updates.agg(skew.total_bytes(), F.sum("n_files")).first()
        if not n_bytes:
            return
        load_id = uuid.uuid4().hex
        n_shards = min(_MAX_SHARDS, math.ceil((n_files or 1) / skew.ROWS_PER_TASK))
        sharded = updates.withColumn(
            "shard", F.pmod(F.hash("network"), F.lit(n_shards))
        )
        upload_key = [*SNAPSHOT_KEY, "uploaded_at"]
        texts = skew.join_lookup(
            files, sharded.drop("n_files"), upload_key, n_bytes=n_bytes
        )
        if n_shards > 1:
            texts = texts.hint("rebalance", "shard")
        texts.sortWithinPartitions("shard", *SNAPSHOT_KEY).write.parquet(
            f"{self._texts}/load={load_id}", partitionBy="shard"
        )
        entries = sharded.withColumn("load", F.lit(load_id))
        if self.catalog.exists():
            entries = entries.unionByName(
                self.catalog.read().join(updates, SNAPSHOT_KEY, "left_anti")
            )
        self.catalog.replace(entries)

    def read(
        self, network: str | None = None, snapshot: str | None = None
    ) -> DataFrame:
        """Read the stored files, optionally filtered by network, snapshot name, or both.

        With a network filter, only its shard folders are listed, regardless of the number of loads.
        """
        predicate = matches_snapshot(network, snapshot)
        empty_df = create_small_df(self.spark, [], SCHEMAS["config_files"])
        if not self.catalog.exists():
            return empty_df
        entries = self.catalog.read().filter(predicate & (F.col("n_files") > 0))
        locations = entries.select(*SNAPSHOT_KEY, "load", "shard")
        folders = [self._texts]
        if network is not None:
            shards = collect_small_table(
                locations.select("load", "shard").distinct(), "loads of a network"
            )
            folders = [
                f"{self._texts}/load={load_id}/shard={shard}"
                for load_id, shard in shards
            ]
        if not folders:
            return empty_df
        reader = self.spark.read.schema(_FILE_SCHEMA).option("basePath", self._texts)
        files = reader.parquet(*map(glob_escaped, folders))
        # The join keys include the partition columns, so Spark prunes unreferenced shards.
        current_files = skew.join_stored_lookup(
            files.filter(predicate), locations, locations.columns, "left_semi"
        )
        return current_files[empty_df.columns]

    def _newer_uploads(self, files: DataFrame, manifest: DataFrame | None) -> DataFrame:
        df = files.select(*SNAPSHOT_KEY, "uploaded_at", "config_id")
        if manifest is not None:
            df = df.unionByName(manifest, allowMissingColumns=True)
        uploads = df.groupBy(*SNAPSHOT_KEY, "uploaded_at").agg(
            F.count("config_id").alias("n_files")
        )
        # An upload that was incomplete at the last save has more files now, so it counts as newer.
        version_columns = ["uploaded_at", "n_files"]
        latest_uploads = skew.latest(
            uploads, SNAPSHOT_KEY, version_columns, version_columns
        )
        if not self.catalog.exists():
            return latest_uploads
        stored = self.catalog.read().select(
            *SNAPSHOT_KEY, F.struct(*version_columns).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*version_columns) > F.col("stored")
        )
        return (
            latest_uploads.join(stored, SNAPSHOT_KEY, "left")
            .filter(is_newer)
            .drop("stored")
        )
