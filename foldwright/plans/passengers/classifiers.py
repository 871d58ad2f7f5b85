"""Standalone classifiers trained on the six basic passenger features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwright.functions.numeric import sigmoid
from foldwright.learning.cases import Cases, FitSpec, build_fold_fits
from foldwright.learning.gaussian import LinearDiscriminant, NaiveBayes
from foldwright.learning.linear_tables import NarrowLogistic
from foldwright.learning.stumps import boost_stumps
from foldwright.learning.validation import (
    compute_confusion_matrices,
    cross_fit,
    build_fold_report,
    predicted_label,
)
from foldwright.operators.frames import create_local_table, columns_to_array
from foldwright.plans.passengers.coding import BASIC_FEATURES, with_basic_features
from foldwright.plans.passengers.splits import NUM_FOLDS, stratified_folds
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test, read_table


def _build_basic_cases(passengers: DataFrame, fold: Column | None = None) -> Cases:
    return Cases.of(
        with_basic_features(passengers), "passengerid", BASIC_FEATURES, "survived", fold
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "passengerid", "probability", "int(probability > 0.5) AS predicted"
    )


def passenger_logistic_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression for survival to convergence and score the test passengers.

    Writes the weights, intercept and convergence flag to ``coefficients``.
    """
    train, test = read_train_test(spark, source, "passengers")
    (model,) = NarrowLogistic(c=1.0).models(_build_basic_cases(train), [FitSpec([0])])
    terms = [
        (term, value, model.converged)
        for term, value in zip([*BASIC_FEATURES, "intercept"], model.coefficients)
    ]
    coefficients = create_local_table(
        spark, terms, "term string, value double, converged boolean"
    )
    Outputs(spark, output).table("coefficients", coefficients)
    *weights, intercept = model.coefficients.tolist()
    margin = sum(
        (weight * col(name) for weight, name in zip(weights, BASIC_FEATURES)),
        lit(intercept),
    )
    return _with_prediction(
        with_basic_features(test).withColumn("probability", sigmoid(margin))
    )


def passenger_linear_discriminant(spark: SparkSession, source: str) -> DataFrame:
    """Classify the test passengers with linear discriminant analysis (class means and pooled covariance)."""
    train, test = read_train_test(spark, source, "passengers")
    test_features = with_basic_features(test).withColumns(
        {"features": columns_to_array(BASIC_FEATURES), "fit": lit(0)}
    )
    return _with_prediction(
        LinearDiscriminant().with_probability(
            test_features, _build_basic_cases(train), [FitSpec([0])]
        )
    )


def passenger_naive_bayes_cv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold Gaussian naive Bayes predictions from stratified 10-fold cross-validation.

    Writes ``fold_accuracy`` and ``confusion_matrix``.
    """
    passengers = read_table(spark, source, "passengers_train")
    cases = _build_basic_cases(passengers, stratified_folds(passengers))
    scores = cross_fit(
        cases, {"naive_bayes": NaiveBayes()}, build_fold_fits(NUM_FOLDS)
    ).scores
    Outputs(spark, output).tables(
        fold_accuracy=build_fold_report(scores),
        confusion_matrix=compute_confusion_matrices(scores),
    )
    scored = cases.attach(
        scores.selectExpr("case", "part", "fit AS fold", "scores[0] AS probability")
    )
    predicted = predicted_label(col("probability")).alias("predicted")
    return scored.select("passengerid", "survived", "fold", "probability", predicted)


def passenger_adaboost_rounds(spark: SparkSession, source: str) -> DataFrame:
    """Boost 200 decision stumps at learning rate 0.05 and return each round's split, error and ensemble accuracy."""
    stumps = boost_stumps(
        _build_basic_cases(read_table(spark, source, "passengers_train")),
        rounds=200,
        rate=0.05,
    )
    history = [
        (round_no, BASIC_FEATURES[feature_index], int(threshold), *other_fields)
        for round_no, (feature_index, threshold, *other_fields) in enumerate(stumps, 1)
    ]
    split_schema = "feature string, threshold int, left_label int, right_label int"
    return create_local_table(
        spark,
        history,
        f"round_no int, {split_schema}, error double, alpha double, accuracy double",
    )
