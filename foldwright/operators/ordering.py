"""Running totals, row numbers and order statistics that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from foldwright.functions.sql_text import array_of
from foldwright.operators.frames import collect_small
from foldwright.session import rows_per_task
from foldwright.workspace import checkpoint

_BITS_PER_PASS = 11
_ROW_BITS = 33


def running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows (``<name>_before``) and the whole group (``<name>_total``).

    ``order_by`` must be unique within a group. Input too large for one task is range-partitioned; each partition
    computes local running sums and offsets them by the subtotals of the preceding partitions.
    """
    df = checkpoint(df)
    if df.count() <= rows_per_task(df.sparkSession):
        return df.withColumns(
            _preceding_sums(group_keys, order_by, measures)
            | _group_totals(group_keys, measures)
        )

    # Range boundaries are sampled, so checkpoint to ensure both branches of the plan see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals = {name: col(f"_{name}") for name in measures}
    offsets_df = (
        partitioned_df.groupBy(*group_keys, "_range")
        .agg(*[F.sum(measure).alias(f"_{name}") for name, measure in measures.items()])
        .withColumns(
            _preceding_sums(group_keys, ["_range"], subtotals)
            | _group_totals(group_keys, subtotals)
        )
        .withColumn("_key", struct(*group_keys, "_range"))
        .drop(*group_keys, "_range", *[f"_{name}" for name in measures])
    )
    joined_df = partitioned_df.withColumn("_key", struct(*group_keys, "_range")).join(
        offsets_df, "_key"
    )
    local_sums = _preceding_sums(["_key"], order_by, measures)
    return joined_df.withColumns(
        {name: col(name) + local_sum for name, local_sum in local_sums.items()}
    ).drop("_key", "_range")


def _preceding_sums(
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        f"{name}_before": coalesce(F.sum(measure).over(window), lit(0))
        for name, measure in measures.items()
    }


def _group_totals(
    group_keys: Sequence[str], measures: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        f"{name}_total": F.sum(measure).over(Window.partitionBy(*group_keys))
        for name, measure in measures.items()
    }


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order using one shuffle. Return the DataFrame and its row count."""
    # The generated ID holds the partition ID in its upper bits and the row index within the partition in its lower bits.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    offset = get(expr(array_of(map(str, offsets), "bigint")), partition_id)
    return sorted_df.withColumn(
        output_column, offset + col(output_column) % (1 << _ROW_BITS)
    ), sum(row_counts.values())


class _RankSearch(NamedTuple):
    """Search state for the key at ``rank`` among the ``rows`` keys between ``low`` and ``high``, inclusive."""

    rank: int
    rows: int
    low: int
    high: int

    @property
    def key(self) -> int | None:
        if self.rank == 0 or self.low == self.high:
            return self.low
        return self.high if self.rank == self.rows - 1 else None

    def narrowed(self, buckets: Sequence[tuple[int, int, int]]) -> _RankSearch:
        rank = self.rank
        for low, high, num_rows in buckets:
            if low >= self.low:
                if rank < num_rows:
                    return _RankSearch(rank, num_rows, low, high)
                rank -= num_rows
        raise RuntimeError("the table changed between two passes")


def find_keys_at_ranks(
    df: DataFrame,
    key: Column,
    stratum: Column,
    get_ranks: Callable[[dict[Any, int]], Mapping[Any, Sequence[int]]],
) -> dict[Any, list[int]]:
    """Find the exact integer keys at the requested ranks for a small number of strata, without shuffling input rows.

    ``get_ranks`` maps per-stratum row counts to zero-based target ranks; ranks past the end are skipped.
    Each pass builds a histogram of about 2,000 buckets around a target rank and narrows to the bucket containing it,
    so a trillion keys take five single-column scans, and no input takes more than seven.
    """
    keyed_df = df.select(stratum.alias("stratum"), key.cast("bigint").alias("key"))
    agg_exprs = [
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        count("*").alias("rows"),
    ]
    stratum_stats = {
        row.stratum: row
        for row in collect_small(
            keyed_df.groupBy("stratum").agg(*agg_exprs), "strata", 1000
        )
    }
    target_ranks = get_ranks({name: row.rows for name, row in stratum_stats.items()})
    searches = {
        name: [
            _RankSearch(rank, row.rows, row.low, row.high)
            for rank in target_ranks[name]
            if rank < row.rows
        ]
        for name, row in stratum_stats.items()
    }
    while pending := [
        search for group in searches.values() for search in group if search.key is None
    ]:
        suffix_bits = min(
            63, max((search.high - search.low).bit_length() for search in pending)
        )
        candidates_df = keyed_df.filter(
            reduce(
                or_,
                [
                    _matches_search_prefix(name, group, suffix_bits)
                    for name, group in searches.items()
                ],
            )
        )
        histogram_df = candidates_df.groupBy(
            "stratum", shiftright("key", max(0, suffix_bits - _BITS_PER_PASS))
        ).agg(*agg_exprs)
        buckets = defaultdict(list)
        for name, _, low, high, num_rows in sorted(
            histogram_df.collect(), key=lambda row: row.low
        ):
            buckets[name].append((low, high, num_rows))
        searches = {
            name: [
                search.narrowed(buckets[name]) if search.key is None else search
                for search in group
            ]
            for name, group in searches.items()
        }
    return {name: [search.key for search in group] for name, group in searches.items()}


def _matches_search_prefix(
    stratum: Any, searches: Sequence[_RankSearch], suffix_bits: int
) -> Column:
    """Match the stratum's keys that equal either bound of a pending search, ignoring the last ``suffix_bits`` bits."""
    prefixes = {
        bound >> suffix_bits
        for search in searches
        if search.key is None
        for bound in (search.low, search.high)
    }
    return col("stratum").eqNullSafe(stratum) & shiftright("key", suffix_bits).isin(
        sorted(prefixes)
    )
