"""Conversion between NumPy arrays and Arrow batches, and aggregation of per-task partial sums."""

from __future__ import annotations

import io
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldwright.workspace import (
    ScratchFolder,
    checkpoint,
    qualify_path,
    get_shared_folder,
)

PARTIAL_SUMS_SCHEMA = "key int, origin int, array binary"
RESULTS_SCHEMA = "key int, conclusion binary"
_MAX_FAN_IN = 32
_MAX_RECEIVED_BYTES = 256 << 20


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Null elements become NaN."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def group_consecutive_batches(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by integer key, yielding ``(key, batches)`` pairs without materializing any group."""

    def split_batches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changes = np.any(
                [np.diff(batch[name].fill_null(0).to_numpy()) for name in key_columns],
                axis=0,
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changes) + 1).tolist(), len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in key_columns), batch[
                    start:end
                ]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_batches(), itemgetter(0))
    )


def to_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_array(payload: bytes) -> np.ndarray:
    return np.load(io.BytesIO(payload), allow_pickle=False)


def build_partial_sums_batch(
    task_index: int, arrays: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    """Serialize one task's per-key arrays into a batch for :func:`add_up`. ``task_index`` is zero-based."""
    columns = {
        "key": pa.array(list(arrays), pa.int32()),
        "origin": pa.array([task_index] * len(arrays), pa.int32()),
        "array": pa.array([to_bytes(array) for array in arrays.values()], pa.binary()),
    }
    return pa.record_batch(columns)


def build_results_batch(results: Mapping[int, Any]) -> pa.RecordBatch:
    """Serialize the per-key results that a task computed from final sums into a batch for :func:`add_up`."""
    payloads = [zlib.compress(pickle.dumps(result), 1) for result in results.values()]
    return pa.record_batch(
        {
            "key": pa.array(list(results), pa.int32()),
            "conclusion": pa.array(payloads, pa.binary()),
        }
    )


def add_up(
    partials: DataFrame, origins: int | None = None, bytes_each: int = 0
) -> dict[int, Any]:
    """Sum arrays by key using a tree reduction, so that no process receives arrays from more than 32 tasks.

    ``origins`` is the number of source tasks; pass it to avoid counting them. ``bytes_each`` is the estimated
    output size per task; larger values lower the fan-in. Rows from :func:`build_results_batch` are already
    final and are collected without further aggregation.
    """
    if "conclusion" in partials.columns:
        rows = partials.toArrow().to_pylist()
        return {
            row["key"]: pickle.loads(zlib.decompress(row["conclusion"])) for row in rows
        }
    return _sum_by_key(_reduce_fan_in(partials, origins, bytes_each).toArrow())


def reduce_and_finalize(
    partials: DataFrame,
    origins: int,
    bytes_each: int,
    finalize: Callable[[int, np.ndarray], Any],
    num_partitions: int,
) -> DataFrame:
    """Sum by key on the executors and return ``finalize(key, total)`` as :func:`build_results_batch` rows."""

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = {}
        for (key,), key_batches in group_consecutive_batches(batches, ["key"]):
            arrays = (
                deserialize_array(array.as_py())
                for batch in key_batches
                for array in batch["array"]
            )
            results[key] = finalize(key, sum(arrays))
        yield build_results_batch(results)

    partitioned_df = _reduce_fan_in(partials, origins, bytes_each).repartitionById(
        num_partitions, "key"
    )
    return partitioned_df.sortWithinPartitions("key", "origin").mapInArrow(
        finalize_partition, RESULTS_SCHEMA
    )


class StoredSums(NamedTuple):
    """Per-key sums, as in :func:`add_up`, persisted to the shared folder for downstream tasks."""

    uri: str

    @staticmethod
    def possible(spark: SparkSession) -> bool:
        """Return whether the shared folder is on a file system that PyArrow can open."""
        try:
            file_system, path = pa.fs.FileSystem.from_uri(
                qualify_path(spark, get_shared_folder(spark))
            )
            return file_system.get_file_info(path).type == pa.fs.FileType.Directory
        except (pa.ArrowException, OSError):
            return False

    @classmethod
    def of(
        cls, partials: DataFrame, origins: int, bytes_each: int, folder: ScratchFolder
    ) -> StoredSums:
        def merge_partials(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [build_partial_sums_batch(0, _sum_by_key(table))]
            )

        by_key = _reduce_fan_in(partials, origins, bytes_each).groupBy("key")
        folder.store(
            by_key.applyInArrow(merge_partials, PARTIAL_SUMS_SCHEMA), large_rows=True
        )
        return cls(qualify_path(partials.sparkSession, folder.path))

    def read(self, key: int | None = None) -> dict[int, np.ndarray]:
        """Read the per-key sums, optionally filtering to a single ``key``."""
        file_system, path = pa.fs.FileSystem.from_uri(self.uri)
        filters = None if key is None else [("key", "=", key)]
        return _sum_by_key(pq.read_table(path, filesystem=file_system, filters=filters))


def _reduce_fan_in(
    partials: DataFrame, origins: int | None, bytes_each: int
) -> DataFrame:
    """Tree-reduce the partial sums until few enough remain for a single process to receive."""
    fan_in = min(max(_MAX_RECEIVED_BYTES // (bytes_each + 1), 2), _MAX_FAN_IN)

    def sum_group(group_key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_partial_sums_batch(group_key[1].as_py(), _sum_by_key(table))]
        )

    if origins is None:
        partials = checkpoint(partials)
        origins = partials.select(F.max("origin") + 1).first()[0] or 0
    while origins > fan_in:
        branches_df = partials.withColumn("branch", expr(f"origin DIV {fan_in}"))
        origins = math.ceil(origins / fan_in)
        partials = branches_df.groupBy("key", "branch").applyInArrow(
            sum_group, PARTIAL_SUMS_SCHEMA
        )
    return partials


def _sum_by_key(table: pa.Table) -> dict[int, np.ndarray]:
    """Sum arrays by key in ``origin`` order, so that floating-point rounding is deterministic."""
    sums: dict[int, np.ndarray] = {}
    for row in sorted(table.to_pylist(), key=lambda row: row["origin"]):
        sums[row["key"]] = sums.get(row["key"], 0) + deserialize_array(row["array"])
    return sums
