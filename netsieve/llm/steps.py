"""Parquet checkpoints on shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from netsieve.session import new_work_dir

_STEP_SETTINGS = {
    # Delete shuffle files when the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow text batches small, since both the JVM and Python hold them off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Step:
    """A DataFrame checkpointed to a new directory. ``rows`` reads the checkpoint back."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._folder = new_work_dir(self._spark)
        with _step_settings(self._spark):
            df.write.parquet(self._folder, compression="zstd")
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the checkpoint directory. Call only after all downstream results are saved."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def save(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and read it back, so it can be reused without recomputation."""
    return Step(df).rows


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
