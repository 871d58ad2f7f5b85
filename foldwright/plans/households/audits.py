"""Data quality checks and exploratory analysis for the raw member tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    row_number,
    sort_array,
    translate,
)

from foldwright.operators.correlation import label_correlations
from foldwright.operators.distributions import kernel_density
from foldwright.operators.frames import repartition_small_scan, union_splits
from foldwright.operators.profiling import (
    column_agreement,
    distinct_counts,
    get_type_category,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import check_same_features, read_train_test, read_table

_SIZE_COLUMN_PAIRS = [("hogar_total", "r4t3"), ("hhsize", "tamhog")]
_HIGHEST_LISTED, _LOWEST_LISTED = 40, 20


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def household_column_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the training and test columns, flag constant and binary ones, and join their codebook descriptions.

    Columns that are constant in either table are uninformative and are dropped. Writes the ``audit`` table, plus
    ``members_train`` and ``members_test`` without those columns, then validates that their features match.
    """
    (train, test), outputs = read_train_test(
        spark, source, "members", checked=False
    ), Outputs(spark, output)
    counts = union_splits(
        *[
            distinct_counts(repartition_small_scan(members, "id"))
            for members in (train, test)
        ]
    )
    cardinalities = (
        counts.groupBy("column_name")
        .pivot("split", ["train", "test"])
        .max("distinct_values")
    )
    descriptions = (
        read_table(spark, source, "codebook")
        .groupBy(_ascii_lower("variable_name").alias("variable"))
        .agg(
            array_join(sort_array(collect_set("variable_description")), "|").alias(
                "description"
            )
        )
    )
    audit = cardinalities.join(
        descriptions, _ascii_lower("column_name") == col("variable"), "left"
    ).selectExpr(
        "column_name",
        "train IS NOT NULL AS in_train",
        "test IS NOT NULL AS in_test",
        "train AS train_distinct",
        "test AS test_distinct",
        "train <=> 2 AS two_valued",
        "column_name != 'target' AND (train <=> 1 OR test <=> 1) AS dropped",
        "coalesce(description, '') AS description",
    )
    audit = outputs.table("audit", audit)
    constant_cols = [row.column_name for row in audit.filter("dropped").collect()]
    written_tables = outputs.tables(
        members_train=train.drop(*constant_cols), members_test=test.drop(*constant_cols)
    )
    check_same_features(*written_tables.values(), "target")
    return audit


def household_count_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure agreement between pairs of columns that should both hold the household size."""
    tables = [
        column_agreement(members, _SIZE_COLUMN_PAIRS, "idhogar")
        for members in read_train_test(spark, source, "members")
    ]
    return union_splits(*tables).withColumnRenamed(
        "groups_differing", "households_differing"
    )


def household_top_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 40 and bottom 20 raw columns by correlation with the household head's poverty level."""
    heads = repartition_small_scan(
        read_table(spark, source, "members_train").filter("parentesco1 = 1"), "id"
    )
    features = [
        field.name
        for field in heads.drop("target").schema
        if get_type_category(field.dataType) != "text"
    ]
    correlations = (
        label_correlations(heads, features, "target")
        .dropna()
        .selectExpr(
            "*",
            f"stack(2, 'top', -1, {_HIGHEST_LISTED}, 'bottom', 1, {_LOWEST_LISTED}) AS (side, direction, listed)",
        )
    )
    # Round so that equal correlations tie regardless of floating-point summation order.
    window = Window.partitionBy("side").orderBy(
        col("direction") * F.round("correlation", 9), "feature"
    )
    ranked_df = correlations.withColumn("place", row_number().over(window))
    return ranked_df.filter("place <= listed").select(
        "side", "place", "feature", "correlation"
    )


def household_rent_density(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the density of monthly rent separately for members in rented dwellings and all other members."""
    rents = read_table(spark, source, "members_train").selectExpr(
        "tipovivi3", "v2a1 AS rent"
    )
    densities = kernel_density(rents, "rent", ["tipovivi3"], reach=3)
    return densities.select("tipovivi3", "point", "rent", "density", "bandwidth", "n")
