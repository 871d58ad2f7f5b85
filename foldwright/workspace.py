"""Utilities for persisting intermediate results so that they survive executor failures.

All results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import Any
from urllib.parse import unquote

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses Spark's own folder, which goes when the session ends.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or str(Path(SparkFiles.getRootDirectory()) / "shared")
            )
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named scratch directory in the shared directory. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def store(
        self,
        frame: DataFrame,
        large_rows: bool = False,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write ``frame`` to this directory as Parquet and return a DataFrame that reads it back.

        ``large_rows`` writes one row per row group, so that megabyte-sized rows can be read one at a time.
        Filters on the ``partition_by`` column benefit from partition pruning.
        """
        writer = (
            frame.write.option("parquet.block.row.count.limit", 1)
            if large_rows
            else frame.write
        )
        writer.parquet(self._path, partitionBy=partition_by)
        return self._spark.read.schema(frame.schema).parquet(self._path)

    def size(self) -> int:
        """Return the total size of the files in this directory, in bytes."""
        file_system, path = _hadoop_path(self._spark, self._path)
        return file_system.getContentSummary(path).getLength()

    def discard(self) -> None:
        file_system, path = _hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage, preserving its partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so that later reads benefit from column pruning."""
    return ScratchFolder(frame.sparkSession, "stage").store(frame)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame like :func:`stage_as_parquet` and delete the files on exit.

    Lazy results that read the staged data must not be evaluated after the block.
    """
    staging_dir = ScratchFolder(frame.sparkSession, "stage")
    try:
        yield staging_dir.store(frame)
    finally:
        staging_dir.discard()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Works on any file system that Spark can read."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI. Paths without a scheme resolve to the cluster's default file system."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_partition_folders(
    spark: SparkSession, location: str, key: str
) -> dict[int, str]:
    """Map each integer partition value to its ``<key>=<value>`` subdirectory, in ascending order."""
    file_system, path = _hadoop_path(spark, location)
    names = (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )
    values = sorted(
        int(name.removeprefix(f"{key}="))
        for name in names
        if name.startswith(f"{key}=")
    )
    return {value: f"{location}/{key}={value}" for value in values}


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rebind_with_settings(frame: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Return ``frame`` bound to an isolated session with the given configuration overrides.

    Unlike :func:`settings`, this does not affect concurrent jobs.
    """
    spark = frame.sparkSession
    view_name = f"table_{uuid.uuid4().hex}"
    with _SETUP_LOCK:
        isolated_session = _get_isolated_session(spark, frozenset(values.items()))
        for name, value in {
            **spark.conf.getAll,
            **values,
        }.items() - isolated_session.conf.getAll.items():
            isolated_session.conf.set(name, value)
    frame.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=4)
def _get_isolated_session(spark: SparkSession, values: frozenset) -> SparkSession:
    """Return a session for these overrides, cached because every session starts its own Python workers."""
    return spark.newSession()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, as ``--py-files`` would."""
    package_dir = Path(__file__).parent
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / "packages"
        / f"{package_dir.name}-tasks.zip"
    )
    with _SETUP_LOCK:
        if archive_path.exists():
            return
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in sorted(package_dir.rglob("*.py")):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
