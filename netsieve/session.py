"""SparkSession defaults and the shared directory for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from netsieve.sources.filesystem import FileSystem

_PACKAGE_ARCHIVE = "netsieve-package.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text compresses well and is slow to parse, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state grows with the fleet, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit SQL options override the defaults."""
    builder = (
        SparkSession.builder.appName("netsieve")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Iterations and micro-batches reuse the same plans, so avoid recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="netsieve-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/netsieve/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors via the shared directory, so no install is needed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it is in an archive that spark-submit already shipped.
        if not package_dir.is_dir() or any(
            uri.endswith(_PACKAGE_ARCHIVE) for uri in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_work_dir(spark)}/{_PACKAGE_ARCHIVE}"
        FileSystem(spark, path).create(path, buffer.getvalue())
        sc.addPyFile(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, which survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def save_step(rows: DataFrame) -> DataFrame:
    """Write an iteration's result to the shared directory as Parquet and read it back.

    A checkpoint would retain the optimizer's size estimate, which repeated joins multiply until
    planning stalls. Reading from Parquet gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    work_dir = new_work_dir(spark)
    rows.write.parquet(work_dir)
    return spark.read.schema(rows.schema).parquet(work_dir)
