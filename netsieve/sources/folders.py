"""Read directory trees of raw text files into DataFrames, and write them back.

Spark's built-in readers list files in a single process, and skip empty files and names that start
with a dot or an underscore. This module lists and reads files on the executors with PyArrow instead.
Opening millions of small files is still slow: ingest a large tree once and run jobs on the tables.
"""

import fnmatch
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.session import save_step, ship_package
from netsieve.small_tables import create_small_df
from netsieve.sources.filesystem import FileSystem

PATHS_PER_TASK = 2000
INTENT_ROOT = "yml/"

_LISTING_SCHEMA = "file_path string, is_folder boolean, modified_us long"


class _FolderLocation(NamedTuple):
    """A folder identified by its file system's root URI and its path under that root."""

    root: str
    path: str

    def opened(self) -> fs.FileSystem:
        # Hadoop uses the s3a and s3n URI schemes, while PyArrow expects s3.
        filesystem, bucket = fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", self.root)
        )
        return fs.SubTreeFileSystem(bucket.rstrip("/") + self.path, filesystem)


def read_text_files(
    spark: SparkSession, folder: str, prefix: str = "", top_level_glob: str = "*"
) -> DataFrame:
    """Read a folder recursively into one row per file: ``file_path``, ``modified_at``, ``text``.

    Paths are relative to the folder, with ``prefix`` prepended. Only top-level entries that match
    ``top_level_glob`` are included. A file is opened only if the query uses its text and its path
    passes the filters.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.is_folder(folder):
        raise FileNotFoundError(f"{folder} is not a folder")
    ship_package(spark)
    tree = _FolderLocation(filesystem.root(), filesystem.absolute(folder))

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_read_bytes, tree.opened()), paths.to_pylist()), pa.binary()
        )

    return _list_files_recursive(spark, tree, top_level_glob).select(
        F.concat(F.lit(prefix), "file_path").alias("file_path"),
        F.timestamp_micros("modified_us").alias("modified_at"),
        F.make_valid_utf8(read_contents("file_path").cast("string")).alias("text"),
    )


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each ``text`` to its relative ``file_path`` under a folder that must not exist yet.

    Writes run on the executors and are idempotent: a retried task rewrites the same files.
    """
    spark = files.sparkSession
    target_fs = FileSystem(spark, folder)
    target_fs.create_folder(folder)
    ship_package(spark)
    write = partial(
        _write_file_batches,
        tree=_FolderLocation(target_fs.root(), target_fs.absolute(folder)),
    )
    write_counts = files.select("file_path", F.col("text").cast("binary")).mapInArrow(
        write, "n long"
    )
    write_counts.agg(F.sum("n")).first()


@dataclass(frozen=True)
class WorkingCopy:
    """An intent folder with one subfolder per host, filtered by the ``hosts`` glob.

    The layout is declared rather than inferred, so no file can affect how other files are read.
    """

    path: str
    hosts: str = "*"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files, with paths of the form ``yml/HOST/NAME``."""
        return read_text_files(spark, self.path, INTENT_ROOT, self.hosts)


@dataclass(frozen=True)
class HostFolder:
    """A folder of intent files for a single ``host``, which defaults to the folder name."""

    path: str
    host: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files, with the paths they would have in a working copy."""
        host = self.host or posixpath.basename(
            FileSystem(spark, self.path).absolute(self.path)
        )
        return read_text_files(spark, self.path, f"{INTENT_ROOT}{host}/")


def _list_files_recursive(
    spark: SparkSession, tree: _FolderLocation, top_level_glob: str
) -> DataFrame:
    """List all files in a directory tree, breadth-first."""

    def repartition_paths(paths: DataFrame, n_paths: int) -> DataFrame:
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_paths, n_cores), n_paths // PATHS_PER_TASK)
        return paths.repartition(n_tasks, "file_path") if n_tasks > 1 else paths

    folders = create_small_df(spark, [("",)], "file_path string")
    n_folders = 1
    files_by_level, n_files = [], 0
    while n_folders:
        list_level = partial(
            _list_folder_entries,
            tree=tree,
            names="*" if files_by_level else top_level_glob,
        )
        entries = save_step(
            repartition_paths(folders, n_folders).mapInArrow(
                list_level, _LISTING_SCHEMA
            )
        )
        counts = dict(entries.groupBy("is_folder").count().collect())
        folders = entries.filter("is_folder")
        n_folders = counts.get(True, 0)
        files_by_level.append(entries.filter(~F.col("is_folder")))
        n_files += counts.get(False, 0)
    return repartition_paths(reduce(DataFrame.union, files_by_level), n_files)


def _list_folder_entries(
    batches: Iterator[pa.RecordBatch], tree: _FolderLocation, names: str
) -> Iterator[pa.RecordBatch]:
    filesystem = tree.opened()
    for batch in batches:
        entries = [
            {
                "file_path": info.path,
                "is_folder": not info.is_file,
                "modified_us": _mtime_micros(info),
            }
            for folder in batch["file_path"].to_pylist()
            for info in filesystem.get_file_info(fs.FileSelector(folder))
            if info.type in (fs.FileType.File, fs.FileType.Directory)
            and fnmatch.fnmatchcase(info.base_name, names)
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _mtime_micros(entry: fs.FileInfo) -> int:
    return (entry.mtime_ns or 0) // 1000


def _read_bytes(files: fs.FileSystem, path: str) -> bytes:
    with files.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def _write_file_batches(
    batches: Iterator[pa.RecordBatch], tree: _FolderLocation
) -> Iterator[pa.RecordBatch]:
    filesystem = tree.opened()
    for batch in batches:
        for path, text in zip(
            batch["file_path"].to_pylist(), batch["text"], strict=True
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is no plain relative path")
            filesystem.create_dir(posixpath.dirname(path) or ".")
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(text.as_py() or b"")
        yield pa.record_batch({"n": [len(batch)]})
