"""Folds, splits and samples of exact size.

Each function finds the boundary keys that split the sorted or randomly ordered rows and returns a column
expression over the row id. Evaluating it requires no shuffle, and the result is independent of partitioning.
Ids must be unique integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, pmod, sequence

from foldwright.functions.numeric import first_match
from foldwright.functions.randomness import random_sort_key
from foldwright.operators.ordering import find_keys_at_ranks, running_totals


def assign_segments(
    df: DataFrame,
    key: str,
    get_start_ranks: Callable[[dict[Any, int]], Mapping[Any, Sequence[int]]],
    stratify: str | None = None,
    seed: str | None = None,
) -> Column:
    """Assign rows to contiguous segments numbered from 0, ordered by ``key`` or randomly if a seed is given.

    ``get_start_ranks`` maps each stratum's row count to the ascending ranks at which its segments 1, 2, ... begin.
    """
    sort_key = (
        col(key) if seed is None else random_sort_key(seed, col(key).cast("bigint"))
    )
    stratum = col(stratify) if stratify else lit(0)
    by_stratum = {
        value: first_match(
            [(sort_key < boundary, i) for i, boundary in enumerate(boundaries)],
            len(boundaries),
        )
        for value, boundaries in find_keys_at_ranks(
            df, sort_key, stratum, get_start_ranks
        ).items()
    }
    if not stratify:
        return by_stratum.get(0, lit(0))
    return first_match(
        [(stratum.eqNullSafe(value), segment) for value, segment in by_stratum.items()],
        0,
    )


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    stratify: str | None = None,
    seed: str | None = None,
) -> Column:
    """Assign each row a zero-based fold. Within a stratum, fold sizes differ by at most one, larger folds first."""

    def get_start_ranks(sizes: dict[Any, int]) -> dict[Any, list[int]]:
        return {
            stratum: [
                fold * (size // num_folds) + min(fold, size % num_folds)
                for fold in range(1, num_folds)
            ]
            for stratum, size in sizes.items()
        }

    return assign_segments(df, key, get_start_ranks, stratify, seed)


def sample_mask(
    df: DataFrame,
    key: str,
    fraction: Fraction,
    seed: str,
    rounding: Callable[[Fraction], int] = round,
    stratify: str | None = None,
) -> Column:
    """Return a mask selecting ``rounding(fraction * rows)`` random rows, allocated to strata by largest remainder."""

    def get_start_ranks(sizes: dict[Any, int]) -> dict[Any, list[int]]:
        total_rows = sum(sizes.values())
        sample_size = rounding(fraction * total_rows)
        quotas = {
            stratum: Fraction(sample_size * size, total_rows)
            for stratum, size in sizes.items()
        }
        by_remainder = sorted(
            quotas, key=lambda stratum: (-(quotas[stratum] % 1), str(stratum))
        )
        rounded_up = by_remainder[: sample_size - sum(map(math.floor, quotas.values()))]
        return {
            stratum: [math.floor(quota) + (stratum in rounded_up)]
            for stratum, quota in quotas.items()
        }

    return assign_segments(df, key, get_start_ranks, stratify, seed) == 0


def undersample_mask(
    df: DataFrame, key: str, label: str, positive_fraction: Fraction, seed: str
) -> Column:
    """Return a mask that keeps all label-1 rows and randomly undersamples label 0 to reach ``positive_fraction``."""

    def get_start_ranks(sizes: dict[Any, int]) -> dict[Any, list[int]]:
        num_negatives = math.floor(
            sizes.get(1, 0) * (1 - positive_fraction) / positive_fraction
        )
        return {stratum: [num_negatives] if stratum == 0 else [] for stratum in sizes}

    return assign_segments(df, key, get_start_ranks, label, seed) == 0


def assign_group_folds(group_key: str, num_folds: int, seed: str) -> Column:
    """Assign all rows of a group to the same random fold, so that no group leaks across a split."""
    return pmod(random_sort_key(seed, group_key), lit(num_folds)).cast("int")


def shuffled_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: str
) -> DataFrame:
    """Repeat the rows in a new random order for each ``epoch``, adding ``row_no``, ``batch_id`` and ``batch_size``."""
    epochs_df = df.select(explode(sequence(lit(1), lit(epochs))).alias("epoch"), "*")
    numbered_df = running_totals(
        epochs_df,
        ["epoch"],
        [random_sort_key(seed, "epoch", key), key],
        {"rows": lit(1)},
    )
    batch_id = expr(f"rows_before DIV {batch_size}")
    return numbered_df.select(
        *epochs_df.columns,
        col("rows_before").alias("row_no"),
        batch_id.alias("batch_id"),
        least(lit(batch_size), col("rows_total") - batch_id * batch_size)
        .cast("int")
        .alias("batch_size"),
    )
