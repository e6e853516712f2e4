"""Read the fleet's Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from netsieve.schemas import SCHEMAS
from netsieve.sources.filesystem import FileSystem, glob_escaped

# Below this much Parquet data, launching another task takes longer than parsing it.
_MIN_TASK_BYTES = 64 * 2**10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{glob_escaped(folder)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``NAME.parquet`` as a stream that picks up new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default Spark skips files a week older than the newest, which would lose backfills.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming path must be a folder or a glob. The braces make a glob matching a file or folder.
    return reader.parquet(f"{glob_escaped(folder)}/{{{name}.parquet}}")


def repartition_small_scan(scan: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, since text parsing is CPU-bound.

    A large table already has enough partitions and is not shuffled. Without a unique key, rows are
    distributed round-robin so that duplicates do not cause skew.
    """
    spark = scan.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = scan.rdd.getNumPartitions()
    if n_partitions >= n_cores:
        return scan
    n_bytes = sum(FileSystem(spark, uri).size(uri) for uri in scan.inputFiles())
    n_tasks = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    return scan.repartition(n_tasks, *unique_key) if n_tasks > n_partitions else scan
