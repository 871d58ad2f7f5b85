"""Test sparse one-hot encoding and logistic regression. A near-zero gradient confirms convergence to the optimum."""

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression

from foldwright.learning.sparse_logistic import SparseLogistic
from foldwright.operators.frames import create_local_table
from foldwright.operators.vocabulary import Vocabulary
from foldwright.plans.passengers import passenger_text_indicator_submission
from foldwright.plans.passengers.text_indicators import TEXT_FIELDS, with_text_fields
from foldwright.sources.tables import read_train_test_union
from tests.support import read_csv_folder, to_pandas, read_stored_table


def lookup_row_weights(rows, fields, weights):
    weights_by_field = {
        field: group.set_index("value").weight
        for field, group in weights.groupby("field")
    }
    return pd.DataFrame(
        {
            field: rows[field].astype("string").map(weights_by_field[field])
            for field in fields
        },
        dtype=float,
    )


def max_abs_gradient(rows, fields, label_col, weights, intercept):
    errors = (
        1
        / (
            1
            + np.exp(-intercept - lookup_row_weights(rows, fields, weights).sum(axis=1))
        )
        - rows[label_col]
    )
    gradients = pd.concat(
        {field: errors.groupby(rows[field].astype("string")).sum() for field in fields}
    ).to_dict()
    assert len(gradients) == len(weights)
    return max(
        abs(errors.sum()),
        *(
            abs(gradients[field, value] + w)
            for field, value, w in weights.itertuples(False)
        ),
    )


def test_text_indicator_model_converges_and_ignores_unseen_values(
    spark, odd_source, tmp_path
):
    predictions = to_pandas(
        passenger_text_indicator_submission(spark, odd_source, str(tmp_path)),
        "split",
        "passengerid",
    )
    rows = to_pandas(
        with_text_fields(read_train_test_union(spark, odd_source, "passengers")),
        "split",
        "passengerid",
    )
    weights = read_stored_table(tmp_path, "weights")
    fit = read_stored_table(tmp_path, "fit").iloc[0]
    assert fit.converged and set(predictions.width) == {len(weights)}
    assert (
        max_abs_gradient(
            rows[rows.split == "train"], TEXT_FIELDS, "survived", weights, fit.intercept
        )
        < 1e-9
    )
    row_weights = lookup_row_weights(rows, TEXT_FIELDS, weights)
    assert (
        predictions.active == row_weights.count(axis=1)
    ).all() and predictions.active.min() < 7
    np.testing.assert_allclose(
        predictions.probability,
        1 / (1 + np.exp(-fit.intercept - row_weights.sum(axis=1))),
    )
    assert (predictions.predicted == (predictions.probability > 0.5)).all()
    assert list(read_csv_folder(tmp_path / "submission").columns) == [
        "PassengerId",
        "Survived",
    ]


def test_model_converges_with_200_000_categories(spark):
    df = spark.range(450_000).selectExpr(
        "id",
        "IF(id % 3 = 0, -1, id DIV 2) AS item",
        "id % 5 AS kind",
        "int(pmod(hash(id), 8) <= id % 5) AS y",
    )
    model = SparseLogistic(tolerance=1e-4).fit(df, ["item", "kind"], "y", "id")
    assert model.converged and model.steps < 10 and model.vocabulary.width > 200_000
    assert (
        max_abs_gradient(
            to_pandas(df),
            ["item", "kind"],
            "y",
            to_pandas(model.weights),
            model.intercept,
        )
        < 1e-4
    )


def test_large_scale_plan_converges_with_multiple_long_tail_fields(spark, as_if_huge):
    columns = (
        "IF(id < 40, 0, id) AS a",
        "IF(id % 9 = 0, id, NULL) AS b",
        "int(pmod(hash(id), 3) = 0) AS y",
    )
    df = spark.range(120).selectExpr("id", *columns)
    model = SparseLogistic(head_levels=1, tolerance=1e-3).fit(df, ["a", "b"], "y", "id")
    rows = to_pandas(df).astype("Int64")
    assert (
        model.converged
        and max_abs_gradient(
            rows, ["a", "b"], "y", to_pandas(model.weights), model.intercept
        )
        < 1e-3
    )


def test_second_high_cardinality_field_needs_no_extra_iterations(spark):
    columns = (
        "id DIV 2 AS item",
        "pmod(hash(id, 1), 400) AS kind",
        "int(pmod(hash(id), 3) = 0) AS y",
    )
    df = spark.range(3000).selectExpr("id", *columns)
    model = SparseLogistic(most_steps=7).fit(df, ["item", "kind"], "y", "id")
    assert model.converged
    assert (
        max_abs_gradient(
            to_pandas(df),
            ["item", "kind"],
            "y",
            to_pandas(model.weights),
            model.intercept,
        )
        < 1e-9
    )


def test_single_class_model_returns_null_probabilities(spark):
    df = spark.range(6).selectExpr("id", "id % 2 AS a", "1 AS y")
    scored_df = SparseLogistic().fit(df, ["a"], "y", "id").transform(df, "id")
    assert {(row.active, row.probability) for row in scored_df.collect()} == {(1, None)}


def test_encoding_stores_only_active_indices_and_supports_pyspark_ml(spark):
    schema = "id int, word string, size int, label int"
    train_df = create_local_table(
        spark,
        [(0, "a", 1, 0), (1, "A", 1, 1), (2, "", None, 1), (3, "a", 2, 0)],
        schema,
    )
    vocabulary = Vocabulary.fit(train_df, ["word", "size"])
    unseen_df = create_local_table(spark, [(4, None, 3, 0), (5, "a ", 2, 1)], schema)
    encoded_df = vocabulary.transform(train_df.union(unseen_df), "id").withColumn(
        "features", vocabulary.ml_vector()
    )
    rows = sorted(encoded_df.collect())
    assert [row.indices for row in rows] == [[0, 2], [0, 4], [3], [1, 2], [], [1]]
    assert all(
        row.features.size == 5 and row.features.indices.tolist() == row.indices
        for row in rows
    )
    assert LogisticRegression(maxIter=2).fit(encoded_df).numFeatures == 5
