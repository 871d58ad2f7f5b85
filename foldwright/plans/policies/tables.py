"""Policy feature groups and deduplicating table readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.repeated_rows import deduplicate_rows
from foldwright.sources.schemas import POLICY_FEATURES
from foldwright.sources.tables import read_train_test, read_table

MISSING_SENTINEL = -1

FEATURES = list(POLICY_FEATURES)
CATEGORICAL_FEATURES = [name for name in FEATURES if name.endswith("_cat")]
BINARY_FEATURES = [name for name in FEATURES if name.endswith("_bin")]
INTERVAL_FEATURES = [
    name for name, dtype in POLICY_FEATURES.items() if dtype == "double"
]
ORDINAL_FEATURES = [
    name
    for name in FEATURES
    if name not in CATEGORICAL_FEATURES + BINARY_FEATURES + INTERVAL_FEATURES
]

VEHICLE_MODEL = "ps_car_11_cat"
MOSTLY_MISSING_FEATURES = ["ps_car_03_cat", "ps_car_05_cat"]
LOW_CARDINALITY_FEATURES = [
    name
    for name in CATEGORICAL_FEATURES
    if name not in [*MOSTLY_MISSING_FEATURES, VEHICLE_MODEL]
]

# The boosted claim models exclude a few weak features and most of the calculated ones.
_WEAK_FEATURES = [
    "ps_ind_10_bin",
    "ps_ind_11_bin",
    "ps_ind_13_bin",
    "ps_car_10_cat",
    "ps_car_11_cat",
]
SELECTED_FEATURES = [
    name for name in FEATURES if "_calc_" not in name and name not in _WEAK_FEATURES
] + ["ps_calc_05", "ps_calc_09"]


def deduplicate_policies(
    policies: DataFrame, features: Iterable[str] = FEATURES
) -> DataFrame:
    """Deduplicate training policies, reading only the given features since rows with the same id are identical."""
    return deduplicate_rows(policies.select("id", "target", *features), "id")


def read_training_policies(
    spark: SparkSession, source: str, features: Iterable[str] = FEATURES
) -> DataFrame:
    """Read the id, target and given features of the deduplicated training policies."""
    return deduplicate_policies(read_table(spark, source, "policies_train"), features)


def read_policy_tables(
    spark: SparkSession, source: str, features: list[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Read the deduplicated training policies and the test policies, selecting only the given features."""
    train, test = read_train_test(spark, source, "policies")
    return deduplicate_policies(train, features), test.select("id", *features)
