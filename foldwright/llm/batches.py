"""Utilities for processing Arrow batches of text in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from foldwright.llm.text import merge_columns
from foldwright.workspace import ship_package

_SLICE_SIZE = 4 << 20


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous data buffer and value offsets. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. The inverse of :func:`buffers`."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_slices(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array of strings or lists of 32-bit numbers into slices of about ``target_bytes``, keeping values whole."""
    is_list = pa.types.is_nested(values.type)
    byte_lengths = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    slice_ids = (
        sizes_to_offsets(byte_lengths.fill_null(0).to_numpy())[:-1] // target_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def with_batched_column(
    df: DataFrame,
    output_col: str,
    data_type: str,
    source: Column,
    batch_fn: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add or replace a column by applying ``batch_fn`` to slices of ``source``, keeping task memory bounded."""
    ship_package(df.sparkSession)
    passthrough_df = df.drop(output_col)
    aliases = {
        column: f"column{index}" for index, column in enumerate(passthrough_df.columns)
    }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["value"], _SLICE_SIZE):
                yield batch[row_slice].set_column(
                    len(aliases), "value", batch_fn(batch["value"][row_slice])
                )

    input_df = df.select(*merge_columns(passthrough_df), source).toDF(
        *aliases.values(), "value"
    )
    schema = StructType(
        [
            *input_df.drop("value").schema,
            StructField("value", DataType.fromDDL(data_type)),
        ]
    )
    restored_columns = {column: col(alias) for column, alias in aliases.items()}
    return input_df.mapInArrow(process_batches, schema).select(
        *merge_columns(df, **restored_columns, **{output_col: col("value")})
    )
