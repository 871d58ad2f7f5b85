"""Predict survival from free-text fields whose cardinality grows with the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foldwright.functions import text
from foldwright.learning.sparse_logistic import SparseLogistic
from foldwright.operators.frames import create_local_table, filter_split
from foldwright.plans.passengers.coding import format_submission
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test_union
from foldwright.workspace import staged

TEXT_FIELDS = (
    "sex",
    "pclass",
    "embarked",
    "ticket",
    "comma_title",
    "deck",
    "ticket_prefix",
)


def with_text_fields(passengers: DataFrame) -> DataFrame:
    """Add the derived ``TEXT_FIELDS`` and fill missing embarkation ports."""
    return passengers.withColumns(
        {
            "embarked": coalesce("embarked", lit("S")),
            "comma_title": text.phrase_after_comma(col("name")),
            "deck": text.first_character(col("cabin")),
            "ticket_prefix": text.code_prefix(col("ticket")),
        }
    )


def passenger_text_indicator_submission(
    spark: SparkSession, source: str, output: str | None = None, c: float = 1.0
) -> DataFrame:
    """Build a submission from raw passenger data, using sparse logistic regression on one-hot encoded text fields.

    Passengers sharing a ticket tend to have the same outcome, so every ticket gets an indicator however rare, as does
    every title, deck and ticket prefix. ``width`` is the total indicator count and ``active`` the count per passenger.
    Writes ``weights``, ``fit`` (intercept and convergence status), ``predictions`` and the ``submission`` CSV.
    """
    text_features = with_text_fields(read_train_test_union(spark, source, "passengers"))
    outputs = Outputs(spark, output)
    with staged(
        text_features.select("split", "passengerid", "survived", *TEXT_FIELDS)
    ) as passengers:
        model = SparseLogistic(c).fit(
            filter_split(passengers, "train"), TEXT_FIELDS, "survived", "passengerid"
        )
        vocabulary_size = model.vocabulary.width
        fit_summary = (model.intercept, model.converged, model.steps)
        predictions = model.transform(passengers, "passengerid").selectExpr(
            "split",
            "passengerid",
            "active",
            f"{vocabulary_size}L AS width",
            "probability",
            "int(probability > 0.5) AS predicted",
        )
        predictions = outputs.tables(
            predictions=predictions,
            weights=model.weights,
            fit=create_local_table(
                spark, [fit_summary], "intercept double, converged boolean, steps int"
            ),
        )["predictions"]
    outputs.prediction_files("submission", format_submission(predictions))
    return predictions
