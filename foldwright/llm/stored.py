"""Intermediate tables materialized in shared storage, with size statistics and lookup joins."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from foldwright.llm.text import int_array_literal
from foldwright.operators.joins import estimate_row_bytes
from foldwright.session import rows_per_task, small_table_bytes
from foldwright.workspace import ScratchFolder, settings

_WRITE_CONF = {
    # A table's shuffle files are never read again once it has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_TASK = 100
_SINGLE_TASK_MAX_BYTES = 128 << 10
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("sweep", default=None)


def temp_column_name() -> str:
    """Return a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class LookupColumns:
    """Columns added by a lookup join, prefixed to avoid name collisions. Values are null for unmatched rows."""

    prefix: str
    first_key: str

    def __getitem__(self, name: str) -> Column:
        return col(f"{self.prefix}_{name}")

    def key(self, name: str) -> Column:
        """Return the join key value from the left side."""
        return col(f"{self.prefix}:{name}")

    @property
    def exists(self) -> Column:
        return self[self.first_key].isNotNull()


@dataclass(frozen=True)
class MaterializedTable:
    """A table written to storage, so it survives executor loss. ``totals`` sums its rows, bytes and ``amounts``."""

    frame: DataFrame
    folder: ScratchFolder
    amounts: Mapping[str, Column]

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: str | None = None, **amounts: Column
    ) -> MaterializedTable:
        folder = ScratchFolder(df.sparkSession, "corpus")
        if cleanup_stack := _CLEANUP_STACK.get():
            cleanup_stack.callback(folder.discard)
        with settings(df.sparkSession, _WRITE_CONF):
            return cls(folder.store(df, partition_by=partition_by), folder, amounts)

    @cached_property
    def totals(self) -> dict[str, int]:
        metrics = {
            "rows": lit(1),
            "bytes": estimate_row_bytes(self.frame),
            **self.amounts,
        }
        df = (
            self.frame.coalesce(1)
            if self.folder.size() <= _SINGLE_TASK_MAX_BYTES
            else self.frame
        )
        return {
            name: total or 0
            for name, total in zip(
                metrics, df.select(*map(F.sum, metrics.values())).first()
            )
        }

    @property
    def rows(self) -> int:
        return self.totals["rows"]

    @cached_property
    def is_small(self) -> bool:
        threshold = small_table_bytes(self.frame.sparkSession)
        return self.folder.size() <= threshold and self.totals["bytes"] <= threshold

    def lookup(
        self,
        df: DataFrame,
        join_keys: Mapping[str, Column | str],
        hot_keys: bool = True,
    ) -> tuple[DataFrame, LookupColumns]:
        """Left join ``df`` with this table, which must have one row per key.

        ``join_keys`` maps this table's key columns to columns or expressions in ``df``. The table is broadcast if its
        measured size is small enough. Otherwise both sides are shuffled and skewed keys are salted. Pass
        ``hot_keys=False`` to skip salting when there is no skew.
        """
        lookup_cols = LookupColumns(temp_column_name(), next(iter(join_keys)))
        lookup_df = self.frame.toDF(
            *[f"{lookup_cols.prefix}_{name}" for name in self.frame.columns]
        )
        # Compute the join keys first so that their source columns are only shuffled if needed downstream.
        key_exprs = {
            key: col(expr) if isinstance(expr, str) else expr
            for key, expr in join_keys.items()
        }
        df = df.withColumns(
            {f"{lookup_cols.prefix}:{key}": expr for key, expr in key_exprs.items()}
        )
        left_keys, right_keys = [lookup_cols.key(key) for key in join_keys], [
            lookup_cols[key] for key in join_keys
        ]
        if self.is_small:
            lookup_df = broadcast(lookup_df)
        elif hot_keys and (salt_counts := _estimate_salt_counts(df, left_keys)):
            salt_count_map = map_from_arrays(
                int_array_literal(salt_counts), int_array_literal(salt_counts.values())
            )

            def get_salt_count(key_cols: list[Column]) -> Column:
                return coalesce(
                    try_element_at(salt_count_map, xxhash64(*key_cols)), lit(1)
                )

            left_salt = temp_column_name()
            right_salt = temp_column_name()
            cast_keys = [
                key.cast(field.dataType)
                for key, field in zip(right_keys, df.select(*left_keys).schema)
            ]
            df = df.withColumn(
                left_salt, spark_partition_id() % get_salt_count(left_keys)
            )
            lookup_df = lookup_df.withColumn(
                right_salt, explode(sequence(lit(0), get_salt_count(cast_keys) - 1))
            )
            left_keys, right_keys = [*left_keys, col(left_salt)], [
                *right_keys,
                col(right_salt),
            ]
        return (
            df.join(
                lookup_df,
                [left == right for left, right in zip(left_keys, right_keys)],
                "left",
            ),
            lookup_cols,
        )


def _estimate_salt_counts(df: DataFrame, key_cols: list[Column]) -> dict[int, int]:
    """Map the hash of each key too large for one task to its salt bucket count. Sampling affects only the plan."""
    max_rows = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows)
    counts = (
        df.select(xxhash64(*key_cols).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > max_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(count / fraction / max_rows) for key_hash, count in hot_keys
    }


class ScratchSpace(ExitStack):
    """Context manager that materializes temporary tables and deletes them on exit."""

    def store(
        self, df: DataFrame, partition_by: str | None = None, **amounts: Column
    ) -> MaterializedTable:
        table = MaterializedTable.of(df, partition_by, **amounts)
        self.callback(table.folder.discard)
        return table


@contextmanager
def swept() -> Iterator[None]:
    """On exit, delete all tables materialized inside the block. Callers must write their results before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield
