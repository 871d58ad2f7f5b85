"""Tests comparing LSH nearest-neighbour search with brute-force search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldwright.arrow import to_lists
from foldwright.operators.hashed_neighbours import LshNeighbours
from foldwright.plans.passengers import passenger_wide_neighbours
from foldwright.plans.passengers.features import (
    WIDE_CATEGORICAL_FEATURES,
    WIDE_NUMERIC_FEATURES,
    WideFeatures,
)
from foldwright.sources.tables import read_train_test
from tests.support import to_pandas, read_stored_table


def to_dense_matrix(numeric, categorical):
    return np.hstack(
        [numeric, pd.get_dummies(pd.DataFrame(categorical)).to_numpy(float)]
    )


def check_and_measure_recall(ids, distances, queries, points, k):
    """Assert that neighbours are distinct, sorted and have correct distances, then return recall@k.

    Recall is the fraction of returned neighbours within the true k-th nearest distance.
    """
    ids = np.stack(ids)
    distances = np.stack(distances)
    exact_distances = np.array(
        [np.square(points - query).sum(axis=1) for query in queries]
    )
    assert (
        ids.shape == (len(queries), k)
        and (np.diff(np.sort(ids)) > 0).all()
        and (np.diff(distances) >= 0).all()
    )
    np.testing.assert_allclose(
        distances, np.take_along_axis(exact_distances, ids, axis=1), atol=1e-9
    )
    return (distances <= np.sort(exact_distances)[:, k - 1 : k] + 1e-9).mean()


def test_passenger_wide_neighbours_has_high_recall(spark, larger_source, tmp_path):
    result = to_pandas(
        passenger_wide_neighbours(spark, larger_source, str(tmp_path)), "passengerid"
    )
    rows = to_pandas(
        WideFeatures.build(
            *read_train_test(spark, larger_source, "passengers")
        ).compact,
        "passengerid",
    )
    matrix = to_dense_matrix(
        rows[list(WIDE_NUMERIC_FEATURES)], rows[list(WIDE_CATEGORICAL_FEATURES)]
    )
    is_train = rows.split == "train"
    indices = np.searchsorted(
        rows.passengerid[is_train], np.stack(result.neighbour_ids)
    )
    recall = check_and_measure_recall(
        indices, result.squared_distances, matrix[~is_train], matrix[is_train], 5
    )
    audit = read_stored_table(tmp_path, "recall_audit").iloc[0]
    assert (
        recall >= 0.95
        and audit.recall == pytest.approx(recall, abs=0.02)
        and audit.tables > 1
    )
    assert (
        result.votes == rows.survived[is_train].to_numpy()[indices].sum(axis=1)
    ).all()
    assert (result.predicted == (result.votes >= 3)).all()


def make_points(spark, num_rows):
    """Generate points as a DataFrame and a dense matrix.

    A third of the points are identical. One categorical column has high cardinality and contains nulls.
    """
    rng = np.random.default_rng(0)
    numeric = rng.normal(size=(num_rows, 6))
    categorical = [
        [f"level {rng.integers(num_rows // 4)}" if i % 5 else None, "ab"[i % 2]]
        for i in range(num_rows)
    ]
    numeric[::3], categorical[::3] = 0, [["hot", "a"]] * len(categorical[::3])
    columns = {
        "id": range(num_rows),
        "features": to_lists(numeric),
        "indicators": categorical,
        "label": np.ones(num_rows, "i4"),
    }
    return spark.createDataFrame(pa.table(columns)), to_dense_matrix(
        numeric, categorical
    )


def test_large_scale_plan_adds_hash_tables_until_target_recall(spark, as_if_huge):
    df, matrix = make_points(spark, 900)
    lsh = LshNeighbours(k=3, recall=0.9, tables=3, bucket_size=32)
    result = lsh.attach(df.where("id >= 600").drop("label"), "id", df.where("id < 600"))
    rows = to_pandas(result.rows, "id")
    assert result.recall == pytest.approx(
        check_and_measure_recall(
            rows.ids, rows.distances, matrix[600:], matrix[:600], 3
        )
    )
    assert result.recall >= 0.9 and result.tables > 3


@pytest.mark.parametrize("points", [0, 2])
def test_returns_all_points_when_fewer_than_k(spark, points):
    df, _ = make_points(spark, 12)
    result = LshNeighbours().attach(
        df.where("id >= 6").drop("label"), "id", df.where(df.id < points)
    )
    assert [sorted(ids) for ids in to_pandas(result.rows).ids] == [
        list(range(points))
    ] * 6
