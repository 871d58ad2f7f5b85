"""Row numbering, cross-validation folds and holdout splits for passengers."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from foldwright.operators.ordering import with_row_numbers
from foldwright.operators.sampling import sample_mask, assign_folds
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test_union, read_table
from foldwright.workspace import run_concurrently

NUM_FOLDS = 10
_HEAD_TAIL_ROWS = 5


def sequential_folds(passengers: DataFrame, num_folds: int = NUM_FOLDS) -> Column:
    """Assign folds as contiguous id ranges."""
    return assign_folds(passengers, "passengerid", num_folds)


def stratified_folds(passengers: DataFrame, num_folds: int = NUM_FOLDS) -> Column:
    """Assign unshuffled folds, stratified by survival."""
    return assign_folds(passengers, "passengerid", num_folds, stratify="survived")


def is_holdout(passengers: DataFrame) -> Column:
    """Return a boolean mask for a random 30% holdout, stratified by survival."""
    return sample_mask(
        passengers,
        "passengerid",
        Fraction(3, 10),
        "holdout",
        math.ceil,
        stratify="survived",
    )


def passenger_stacked_positions(spark: SparkSession, source: str) -> DataFrame:
    """Union both splits and add consecutive row numbers, by id (training rows first) and by descending fare.

    The row numbers let callers slice, paginate or take the head and tail with a simple filter.
    """
    passengers = read_train_test_union(spark, source, "passengers").select(
        "split", "passengerid", "survived", "fare"
    )
    numbered, row_count = with_row_numbers(
        passengers, [desc("split"), "passengerid"], "row_no"
    )
    by_fare, _ = with_row_numbers(
        numbered, [desc_nulls_last("fare"), "row_no"], "fare_row_no"
    )
    row_no = col("row_no")
    return by_fare.withColumns(
        {
            "in_head": row_no < _HEAD_TAIL_ROWS,
            "in_tail": row_no >= row_count - _HEAD_TAIL_ROWS,
        }
    )


def passenger_ordered_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign ten unshuffled folds by id, both with and without stratification by survival."""
    passengers = read_table(spark, source, "passengers_train")
    fold, stratified_fold = run_concurrently(
        spark,
        lambda: sequential_folds(passengers),
        lambda: stratified_folds(passengers),
    )
    return passengers.select(
        "passengerid",
        "survived",
        fold.alias("fold"),
        stratified_fold.alias("stratified_fold"),
    )


def passenger_stratified_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Randomly split labelled passengers 70/30, stratified by survival.

    Writes the ``train`` and ``holdout`` tables.
    """
    passengers = read_table(spark, source, "passengers_train")
    holdout_mask = is_holdout(passengers)
    Outputs(spark, output).tables(
        train=passengers.filter(~holdout_mask), holdout=passengers.filter(holdout_mask)
    )
    return passengers.select(
        "passengerid",
        "survived",
        when(holdout_mask, "holdout").otherwise("train").alias("role"),
    )
