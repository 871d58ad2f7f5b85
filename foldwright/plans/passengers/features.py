"""Passenger feature sets: binned features, a wide one-hot matrix, and inputs to the stacking ensemble."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, get, length, lit

from foldwright.functions import text
from foldwright.functions.numeric import bucketize, to_indicator, log_or_zero, recode
from foldwright.operators.encoding import OneHotEncoding
from foldwright.operators.frames import filter_split, union_splits, columns_to_array
from foldwright.operators.imputation import Imputer, impute_random
from foldwright.plans.passengers.cleaning import fill_age_from_similar, mark_outliers
from foldwright.plans.passengers.coding import (
    AGE_EDGES,
    FARE_EDGES,
    is_female,
    port_code,
    relative_count,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test_union, read_train_test, read_table
from foldwright.workspace import checkpoint, run_concurrently

BANDED_FEATURES = (
    "pclass",
    "sex",
    "sibsp",
    "parch",
    "embarked",
    "initial",
    "age_band",
    "family_size",
    "alone",
    "fare_cat",
)
STACKING_FEATURES = (
    "pclass",
    "sex",
    "age_band",
    "parch",
    "fare_band",
    "embarked",
    "name_length",
    "has_cabin",
    "family_size",
    "is_alone",
    "title",
)
WIDE_NUMERIC_FEATURES = (
    "sex",
    "age",
    "sibsp",
    "parch",
    "log_fare",
    "fsize",
    "single",
    "smallf",
    "medf",
    "largef",
)
WIDE_CATEGORICAL_FEATURES = ("Title", "Em", "Cabin", "T", "Pc")

# Title groups for each feature set, keyed by encoded value.
_BANDED_TITLES = {
    0: ["Mr", "Dr", "Major", "Capt", "Sir", "Don"],
    1: ["Mrs", "Lady", "Countess"],
    2: ["Miss", "Mlle", "Mme", "Ms"],
    3: ["Master"],
}
_WIDE_TITLES = {"0": ["Master"], "1": ["Miss", "Ms", "Mme", "Mlle", "Mrs"], "2": ["Mr"]}
_STACKING_TITLES = {
    1: ["Mr"],
    2: ["Miss", "Mlle", "Ms"],
    3: ["Mrs", "Mme"],
    4: ["Master"],
    5: [
        "Lady",
        "Countess",
        "Capt",
        "Col",
        "Dr",
        "Major",
        "Rev",
        "Sir",
        "Jonkheer",
        "Dona",
    ],
}
# Typical ages, indexed by _BANDED_TITLES code. The last entry covers all other titles.
_DEFAULT_AGES_BY_TITLE = [33, 36, 22, 5, 46]


def passenger_text_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title (using three parsing rules), ticket prefix and deck from the free-text fields."""
    name = col("name")
    return read_train_test_union(spark, source, "passengers").select(
        "split",
        "passengerid",
        text.dotted_word(name).alias("dot_title"),
        text.spaced_dotted_word(name).alias("spaced_title"),
        text.phrase_after_comma(name).alias("comma_title"),
        text.code_prefix(col("ticket")).alias("ticket_prefix"),
        text.first_character(col("cabin")).alias("deck"),
        length(name).alias("name_length"),
    )


def impute_ages_by_title(passengers: DataFrame) -> DataFrame:
    """Add ``initial`` (the encoded title) and ``age_filled`` (the age, or the title's default age if null)."""
    with_title = passengers.withColumn("initial", text.dotted_word(col("name")))
    with_title = with_title.withColumn(
        "initial", recode(col("initial"), _BANDED_TITLES, len(_BANDED_TITLES))
    )
    return with_title.withColumn(
        "age_filled", coalesce("age", get(lit(_DEFAULT_AGES_BY_TITLE), "initial"))
    )


def with_banded_features(passengers: DataFrame) -> DataFrame:
    """Derive the ten ``BANDED_FEATURES`` without fitting. All features are non-null."""
    return impute_ages_by_title(passengers).withColumns(
        {
            "sex": is_female(),
            "embarked": port_code(),
            "age_band": bucketize(col("age_filled"), AGE_EDGES),
            "family_size": relative_count(),
            "alone": to_indicator(relative_count() == 0),
            "fare_cat": coalesce(bucketize(col("fare"), FARE_EDGES), lit(0)),
        }
    )


def passenger_banded_features(spark: SparkSession, source: str) -> DataFrame:
    """Build ten integer features per labelled passenger, including title, age and fare bins, and family size."""
    binned = with_banded_features(read_table(spark, source, "passengers_train"))
    return binned.select("passengerid", "survived", *BANDED_FEATURES)


@dataclass(frozen=True)
class WideFeatures:
    """Ten numeric and five categorical features for both splits, with the one-hot vocabulary and the outliers.

    Training outliers are removed first. Medians and vocabulary are then fitted on both splits, without labels.
    """

    compact: DataFrame
    outliers: DataFrame

    @classmethod
    def build(cls, train: DataFrame, test: DataFrame) -> WideFeatures:
        flagged = mark_outliers(train)
        passengers = union_splits(
            flagged.filter("NOT outlier").select(*train.columns), test
        )
        age_imputed, fare_imputer = run_concurrently(
            train.sparkSession,
            lambda: fill_age_from_similar(passengers),
            lambda: Imputer.fit(passengers, median=["fare"]),
        )
        encoded = with_wide_columns(fare_imputer.transform(age_imputed))
        compact = checkpoint(
            encoded.select(
                "split",
                "passengerid",
                "survived",
                *WIDE_NUMERIC_FEATURES,
                *WIDE_CATEGORICAL_FEATURES,
            )
        )
        return cls(compact, flagged.filter("outlier").select(*train.columns))

    @cached_property
    def vocabulary(self) -> OneHotEncoding:
        return OneHotEncoding.fit(self.compact, WIDE_CATEGORICAL_FEATURES, "string")

    @property
    def names(self) -> list[str]:
        return [*WIDE_NUMERIC_FEATURES, *self.vocabulary.names]

    @property
    def features(self) -> Column:
        """The feature vector as an array expression over ``compact``, in the order of ``names``."""
        return concat(columns_to_array(WIDE_NUMERIC_FEATURES), self.vocabulary.vector())

    @property
    def matrix(self) -> DataFrame:
        """The feature matrix: split, id, label and one numeric column per entry in ``names``."""
        return self.vocabulary.transform(self.compact).drop(*WIDE_CATEGORICAL_FEATURES)

    @property
    def train(self) -> DataFrame:
        return filter_split(self.matrix, "train")


def with_wide_columns(passengers: DataFrame) -> DataFrame:
    """Derive ``WIDE_NUMERIC_FEATURES`` and ``WIDE_CATEGORICAL_FEATURES``. Expects imputed ages and fares."""
    family_size = relative_count() + 1
    columns = {
        "sex": is_female(),
        "age": col("age"),
        "sibsp": col("sibsp"),
        "parch": col("parch"),
        "log_fare": log_or_zero(col("fare")),
        "fsize": family_size,
        "single": to_indicator(family_size == 1),
        "smallf": to_indicator(family_size == 2),
        "medf": to_indicator(family_size.between(3, 4)),
        "largef": to_indicator(family_size >= 5),
        "Title": recode(col("name"), _WIDE_TITLES, "3"),
        "Em": coalesce("embarked", lit("S")),
        "Cabin": text.first_character(col("cabin")),
        "T": text.code_prefix(col("ticket")),
        "Pc": col("pclass").cast("string"),
    }
    return passengers.withColumn(
        "name", text.phrase_after_comma(col("name"))
    ).withColumns(columns)


def passenger_onehot_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the wide feature matrix: remove outliers, impute nulls, log-transform fares and one-hot encode.

    Returns each passenger's numeric features and active indicator names. Writes ``train_matrix`` and
    ``test_matrix`` with one 0/1 column per indicator, and the ``vocabulary``.
    """
    wide = WideFeatures.build(*read_train_test(spark, source, "passengers"))
    Outputs(spark, output).tables(
        train_matrix=wide.train,
        test_matrix=filter_split(wide.matrix, "test").drop("survived"),
        vocabulary=wide.vocabulary.to_table(spark),
    )
    indicators = array(
        *[concat(lit(f"{name}_"), name) for name in WIDE_CATEGORICAL_FEATURES]
    ).alias("indicators")
    width = lit(len(wide.vocabulary.entries)).alias("width")
    return wide.compact.select(
        "split", "passengerid", *WIDE_NUMERIC_FEATURES, indicators, width
    )


def build_stacking_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return both splits with the label, imputed integer ``age`` and the eleven ``STACKING_FEATURES``."""
    fare_imputer, *age_imputed_splits = run_concurrently(
        train.sparkSession,
        lambda: Imputer.fit(train, median=["fare"]),
        lambda: impute_random(train, "age", "passengerid", "train ages"),
        lambda: impute_random(test, "age", "passengerid", "test ages"),
    )
    encoded = with_stacking_codes(
        fare_imputer.transform(union_splits(*age_imputed_splits))
    )
    return encoded.select(
        "split",
        "passengerid",
        "survived",
        *STACKING_FEATURES[:2],
        "age",
        *STACKING_FEATURES[2:],
    )


def with_stacking_codes(passengers: DataFrame) -> DataFrame:
    """Derive the ``STACKING_FEATURES``. Expects imputed ages and fares."""
    return passengers.withColumn(
        "title", text.spaced_dotted_word(col("name"))
    ).withColumns(
        {
            "sex": 1 - is_female(),
            "age_band": bucketize(col("age"), AGE_EDGES),
            "fare_band": bucketize(col("fare"), FARE_EDGES),
            "embarked": port_code(),
            "name_length": length("name"),
            "has_cabin": to_indicator(col("cabin").isNotNull()),
            "family_size": relative_count() + 1,
            "is_alone": to_indicator(relative_count() == 0),
            "title": recode(col("title"), _STACKING_TITLES, 0),
        }
    )


def passenger_stacking_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the stacking ensemble's eleven integer features, imputing missing ages with seeded random values."""
    return build_stacking_features(*read_train_test(spark, source, "passengers")).drop(
        "survived"
    )
