"""Filter a DataFrame by an ID list that may be too large to broadcast."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from foldwright.functions.sql_text import quoted
from foldwright.operators.joins import LookupTable, salt_hot_keys
from foldwright.session import rows_per_task, small_table_bytes
from foldwright.workspace import checkpoint, run_concurrently

_ID_COLUMN = "_listed_id"
_BYTES_PER_WORD = 16
_BITS_PER_ID = 3
# A 64-bit word has a false positive rate of 1% with four IDs and about 50% with 32.
_IDS_PER_WORD, _MOST_IDS_PER_WORD = 4, 32


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each ID sets a few bits of one word (Putze, Sanders and Singler, 2007).

    The words are stored in a DataFrame that is built by aggregation, probed by a join and capped at the broadcast limit.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str, count: int) -> BloomFilter | None:
        """Build a filter for ``count`` IDs, or return None if no broadcastable filter would be selective enough."""
        num_words = min(
            math.ceil(count / _IDS_PER_WORD) + 1,
            small_table_bytes(df.sparkSession) // _BYTES_PER_WORD,
        )
        if count >= num_words * _MOST_IDS_PER_WORD:
            return None
        words_df = df.groupBy(_bloom_word_index(column, num_words).alias("_word")).agg(
            bit_or(_bits(column)).alias("_bits")
        )
        return cls(checkpoint(words_df), num_words)

    def divide(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        probed_df = df.join(
            broadcast(self.words),
            _bloom_word_index(column, self.size) == col("_word"),
            "left",
        )
        might_contain = col("_bits").bitwiseAND(_bits(column)).eqNullSafe(_bits(column))
        return probed_df.filter(might_contain).drop("_word", "_bits"), probed_df.filter(
            ~might_contain
        ).drop("_word", "_bits")


@dataclass(frozen=True)
class IdSplitResult:
    """The matched rows (``kept``), unmatched rows (``dropped``) and input row count (``rows``)."""

    kept: DataFrame
    dropped: DataFrame
    rows: int


def split_by_ids(df: DataFrame, id_column: str, ids_df: DataFrame) -> IdSplitResult:
    """Split a DataFrame by a single-column ID list using a semi-join and an anti-join, preserving rows and columns.

    Nulls never match, and duplicate IDs do not duplicate rows. An ID list with more rows than ``df`` is prefiltered
    with a Bloom filter of the IDs in ``df``. The remaining IDs are broadcast if small enough. Otherwise, a Bloom filter
    of the list rules out most unmatched rows without a shuffle, and only the rest are shuffled, with hot keys salted.
    """
    if len(ids_df.columns) != 1:
        raise ValueError(f"the list must have one column, not {len(ids_df.columns)}")
    spark = df.sparkSession
    columns = list(map(quoted, df.columns))
    # Cast to a common type, because equal numbers of different types hash differently.
    common_type = df.select(quoted(id_column)).union(ids_df).schema[0].dataType
    keyed_df = df.withColumn(_ID_COLUMN, col(quoted(id_column)).cast(common_type))
    lookup_df = (
        ids_df.toDF(_ID_COLUMN)
        .select(col(_ID_COLUMN).cast(common_type))
        .filter(col(_ID_COLUMN).isNotNull())
    )
    num_rows, num_ids = run_concurrently(spark, df.count, ids_df.count)
    if num_ids > num_rows and (
        input_bloom := BloomFilter.of(keyed_df, _ID_COLUMN, num_rows)
    ):
        lookup_df, _ = input_bloom.divide(lookup_df, _ID_COLUMN)

    distinct_ids, excluded_df, join_keys = (
        LookupTable.of(lookup_df.distinct()),
        keyed_df.limit(0),
        [_ID_COLUMN],
    )
    if distinct_ids.small:
        lookup_df = broadcast(distinct_ids.table)
    else:
        if lookup_bloom := BloomFilter.of(
            distinct_ids.table, _ID_COLUMN, distinct_ids.table.count()
        ):
            keyed_df, excluded_df = lookup_bloom.divide(keyed_df, _ID_COLUMN)
        with_partition_id_df = keyed_df.withColumn("_origin", spark_partition_id())
        keyed_df, lookup_df = salt_hot_keys(
            with_partition_id_df,
            distinct_ids.table,
            join_keys,
            "_origin",
            rows_per_task(spark),
        )
        join_keys = [*join_keys, "_piece"]
    matched_df, unmatched_df = (
        keyed_df.join(lookup_df, join_keys, join_type).select(*columns)
        for join_type in ("left_semi", "left_anti")
    )
    return IdSplitResult(
        matched_df, unmatched_df.union(excluded_df.select(*columns)), num_rows
    )


def _bloom_word_index(column: str, num_words: int) -> Column:
    return shiftrightunsigned(xxhash64(column), 6 * _BITS_PER_ID) % num_words


def _bits(column: str) -> Column:
    bit_positions = [
        f"int(shiftright(xxhash64({quoted(column)}), {6 * i}) & 63)"
        for i in range(_BITS_PER_ID)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
