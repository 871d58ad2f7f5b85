"""Upsert the latest row per key into plain Parquet, at an amortized cost proportional to batch size, not table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from foldwright.operators.frames import create_local_table
from foldwright.sources.outputs import Outputs
from foldwright.workspace import exists, list_partition_folders


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: a snapshot, ``<name>/through=<batch>``, plus changes, ``<name>_changes/batch=<batch>``.

    Reads return the row with the highest ``version`` columns per key, so merges are idempotent and
    order-independent. Changes are compacted into a new snapshot once their row count exceeds ``compact_at`` times
    the snapshot's, so each row is written only a few times on average. Incomplete writes are ignored.
    Snapshots and changes older than the latest snapshot are never read again and may be expired.
    """

    outputs: Outputs
    name: str
    schema: StructType
    key: str
    version: Sequence[str]
    compact_at: float = 0.5

    def read(self) -> DataFrame:
        snapshot_df, changes_df = self._current()
        return self._newest(snapshot_df.union(changes_df))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outputs.table(
            f"{self.name}_changes/batch={batch_id}", self._newest(batch_df)
        )
        snapshot_df, changes_df = self._current()
        if changes_df.count() > self.compact_at * snapshot_df.count():
            self.outputs.table(
                f"{self.name}/through={batch_id}",
                self._newest(snapshot_df.union(changes_df)),
            )

    def _current(self) -> tuple[DataFrame, DataFrame]:
        snapshot_paths = self._whole(self.name, "through", after=-1)
        change_paths = self._whole(
            f"{self.name}_changes", "batch", after=max(snapshot_paths, default=-1)
        )
        return self._scan(list(snapshot_paths.values())[-1:]), self._scan(
            list(change_paths.values())
        )

    def _whole(self, name: str, partition_col: str, after: int) -> dict[int, str]:
        spark = self.outputs.spark
        partition_paths = list_partition_folders(
            spark, self.outputs.path(name), partition_col
        )
        return {
            batch_id: path
            for batch_id, path in partition_paths.items()
            if batch_id > after and exists(spark, f"{path}/_SUCCESS")
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.outputs.spark
        schema = self.schema.toNullable().toDDL()
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_table(spark, [], schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*self.schema.names), struct(*self.version)).alias(
            "newest"
        )
        return df.groupBy(self.key).agg(latest_record).select("newest.*")
