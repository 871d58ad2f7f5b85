"""CSV import, CSV export and deduplication of policies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from foldwright.operators.frames import repartition_small_scan, union_splits
from foldwright.operators.repeated_rows import deduplicate_rows
from foldwright.plans.policies.tables import FEATURES, MISSING_SENTINEL
from foldwright.sources.csv_files import read_csv_header, read_csv_with_sentinel
from foldwright.sources.outputs import Outputs
from foldwright.sources.schemas import TABLE_SCHEMAS
from foldwright.sources.tables import check_same_features, read_table
from foldwright.workspace import run_concurrently

_TABLES = ("policies_train", "policies_test")


def export_policy_files(train: DataFrame, test: DataFrame, outputs: Outputs) -> None:
    """Write both policy tables as directories of CSV files with headers, readable by :func:`load_policy_files`."""
    exports = [
        partial(
            outputs.csv,
            f"{table}.csv",
            repartition_small_scan(policies.selectExpr(*TABLE_SCHEMAS[table]), "id"),
        )
        for table, policies in zip(_TABLES, (train, test))
    ]
    run_concurrently(outputs.spark, *exports)


def load_policy_files(spark: SparkSession, source: str) -> DataFrame:
    """Load the training and test CSV files as one table, replacing the -1 sentinel with null. Duplicates are kept.

    The test files must have the same columns as the training files, except for the target.
    """
    paths = {table: f"{source}/{table}.csv" for table in _TABLES}
    check_same_features(
        *[read_csv_header(spark, path) for path in paths.values()], "target"
    )
    return union_splits(
        *[
            read_csv_with_sentinel(
                spark, path, TABLE_SCHEMAS[table], FEATURES, MISSING_SENTINEL
            )
            for table, path in paths.items()
        ]
    )


def policy_duplicate_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count training policies by their number of identical rows. Writes ``distinct_policies``."""
    policies = read_table(spark, source, "policies_train")
    Outputs(spark, output).table("distinct_policies", deduplicate_rows(policies, "id"))
    # Group by id and row hash to avoid shuffling all 59 columns.
    copy_counts = policies.groupBy("id", xxhash64(*policies.columns)).agg(
        count("*").alias("copies")
    )
    return copy_counts.groupBy("copies").agg(
        count("*").alias("policies"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        F.min("id").alias("first_id"),
    )
