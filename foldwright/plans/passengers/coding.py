"""Encodings and bin edges shared by the passenger feature sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from foldwright.functions.numeric import bucketize, to_indicator, recode

# Five 16-year age bins, and four fare bins split at the usual fare quartiles.
AGE_EDGES = (16, 32, 48, 64)
FARE_EDGES = (7.91, 14.454, 31)

BASIC_FEATURES = ("pclass", "sibsp", "parch", "sex", "age_band", "fare_band")


def is_female() -> Column:
    return to_indicator(col("sex") == "female")


def port_code() -> Column:
    """Encode the embarkation port as S=0, C=1, Q=2. Missing values default to S, the most likely port."""
    return recode(col("embarked"), {1: ["C"], 2: ["Q"]}, 0)


def relative_count() -> Column:
    return col("sibsp") + col("parch")


def with_basic_features(passengers: DataFrame) -> DataFrame:
    """Derive the six ``BASIC_FEATURES`` without fitting. Null ages and fares go in the lowest bin."""
    return passengers.withColumns(
        {
            "sex": is_female(),
            "age_band": coalesce(bucketize(col("age"), AGE_EDGES), lit(0)),
            "fare_band": coalesce(bucketize(col("fare"), FARE_EDGES), lit(0)),
        }
    )


def format_submission(predictions: DataFrame) -> DataFrame:
    """Select the test predictions and rename their columns to match the submission format."""
    return predictions.filter("split = 'test'").selectExpr(
        "passengerid AS PassengerId", "predicted AS Survived"
    )
