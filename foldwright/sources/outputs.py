"""Manage the tables and files in a job's output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.frames import create_local_table
from foldwright.sources.csv_files import write_csv
from foldwright.sources.json_documents import write_documents
from foldwright.workspace import ScratchFolder, run_concurrently, exists, make_folder


class Outputs:
    """Named outputs of one job. Without a folder, they go to a new one under ``spark.checkpoint.dir``.

    Each name is recorded under ``_outputs`` when it is first written. A rerun replaces only outputs recorded there,
    and refuses to write over anything else.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or ScratchFolder(spark, "output").path

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Register an output and return its path. Raise if the path already exists but is not registered."""
        marker_path = self.path(f"_outputs/{name}")
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is not an output of an earlier run and will not be replaced"
                )
            make_folder(self.spark, marker_path)
        return self.path(name)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.mode("overwrite").parquet(self.claim(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*df.columns) if partition_by else stored_df

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist."""
        if exists(self.spark, self.path(name)):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return create_local_table(self.spark, [], schema)

    def is_whole(self, name: str) -> bool:
        """Check for the ``_SUCCESS`` marker that indicates a completed write."""
        return exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def tables(
        self, **dfs: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. Pass a callable if building a DataFrame triggers Spark jobs."""

        def write_table(name: str) -> DataFrame:
            return self.table(
                name, dfs[name] if isinstance(dfs[name], DataFrame) else dfs[name]()
            )

        return dict(
            zip(
                dfs,
                run_concurrently(
                    self.spark, *[partial(write_table, name) for name in dfs]
                ),
            )
        )

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write CSV files with headers and return their directory."""
        write_csv(df, self.claim(name), partition_by, mode="overwrite")
        return self.path(name)

    def prediction_files(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Export evenly sized CSV files (a single file for a small table) and return their directory."""
        return self.csv(name, df.hint("rebalance", *partition_by), partition_by)

    def documents(self, name: str, df: DataFrame, key_col: str) -> str:
        """Write JSON documents and return their directory."""
        write_documents(df, self.claim(name), key_col, mode="overwrite")
        return self.path(name)
