"""Deduplicate a wide table without holding all its rows in hash tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from foldwright.operators.joins import LookupTable
from foldwright.session import rows_per_task

_NARROW_COLUMNS = 8


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows as ``df.distinct()``, optimised for a nearly unique, nullable ``key``.

    Rows with a unique key cannot be duplicates, so only the remaining rows are compared across all columns. If there
    are too many duplicate keys to broadcast, all rows are compared. Both the key count and the comparison repartition
    by row count to bound task size, regardless of the session's shuffle partition setting.
    """
    if len(df.columns) <= _NARROW_COLUMNS:
        return df.distinct()

    def repartition(
        input_df: DataFrame, row_count: int, partition_key: str
    ) -> DataFrame:
        return input_df.repartition(
            math.ceil((row_count or 1) / rows_per_task(df.sparkSession)), partition_key
        )

    key_hash, total_rows = xxhash64(key), df.count()
    by_key = repartition(df.select(key_hash.alias("_key")), total_rows, "_key").groupBy(
        "_key"
    )
    duplicates = LookupTable.of(
        by_key.agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    if not duplicates.small:
        return repartition(df, total_rows, key).distinct()
    keys = broadcast(duplicates.table.select("_key"))
    condition = key_hash == col("_key")
    count = duplicates.table.select(F.sum("_rows")).first()[0]
    return df.join(keys, condition, "anti").union(
        repartition(df.join(keys, condition, "semi"), count, key).distinct()
    )
