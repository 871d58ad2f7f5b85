"""Principal component analysis (PCA) of an array column, computed in one pass from per-partition Gram matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldwright.arrow import (
    PARTIAL_SUMS_SCHEMA,
    add_up,
    build_partial_sums_batch,
    to_lists,
    to_matrix,
)
from foldwright.workspace import ship_package

_MAX_VALUES_PER_BATCH = 500_000


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: the mean vector and the unit principal axes, as rows in descending order of variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, num_components: int
    ) -> PrincipalComponents:
        ship_package(df.sparkSession)

        def compute_gram_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = None
            for batch in _split_batches(batches, column):
                x = np.column_stack([to_matrix(batch[column]), np.ones(len(batch))])
                gram = x.T @ x if gram is None else gram + x.T @ x
            if gram is not None:
                yield build_partial_sums_batch(
                    TaskContext.get().partitionId(), {0: gram}
                )

        sums = add_up(
            df.select(column).mapInArrow(compute_gram_matrix, PARTIAL_SUMS_SCHEMA)
        )
        if not sums:
            raise ValueError("there are no rows to find components in")
        moments = sums[0] / sums[0][-1, -1]
        mean = moments[-1, :-1]
        eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))[1].T[
            ::-1
        ][:num_components]
        # Eigenvector signs are arbitrary; make the largest-magnitude entry positive for reproducibility.
        largest_entries = np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
        )
        return cls(mean, eigenvectors * np.sign(largest_entries))

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the column with its ``components`` and the mean squared reconstruction error, ``squared_error``."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, column):
                centered = to_matrix(batch[column]) - self.mean
                components = centered @ self.directions.T
                errors = np.square(centered - components @ self.directions).mean(axis=1)
                projected = batch.drop_columns(column).append_column(
                    "components", to_lists(components)
                )
                yield projected.append_column("squared_error", pa.array(errors))

        passthrough_schema = df.drop(column).schema.toDDL()
        return df.mapInArrow(
            project,
            f"{passthrough_schema}, components array<double>, squared_error double",
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by value count to limit memory use, since each step makes several double-precision copies."""
    for batch in filter(len, batches):
        max_rows = max(1, _MAX_VALUES_PER_BATCH // max(1, len(batch[column][0])))
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )
