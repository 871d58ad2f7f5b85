"""Check non-SQL passenger jobs against brute-force results or holdout accuracy, and verify job outputs."""

import math

import numpy as np
import pandas as pd
import pytest
from foldwright.plans import passengers as jobs
from tests.support import to_pandas, majority_baseline_accuracy, read_stored_table


@pytest.fixture(scope="module")
def train(odd_source):
    return read_stored_table(odd_source, "passengers_train").sort_values(
        "passengerid", ignore_index=True
    )


@pytest.fixture(scope="module")
def unlabelled(odd_source):
    return read_stored_table(odd_source, "passengers_test").sort_values(
        "passengerid", ignore_index=True
    )


@pytest.fixture(scope="module")
def good_accuracy(train):
    return majority_baseline_accuracy(train.survived) + 0.1


def build_basic_features(passengers):
    age_band = sum(passengers.age > edge for edge in (16, 32, 48, 64))
    fare_band = sum(passengers.fare > edge for edge in (7.91, 14.454, 31))
    columns = [
        passengers.pclass,
        passengers.sibsp,
        passengers.parch,
        passengers.sex == "female",
        age_band,
        fare_band,
    ]
    return np.column_stack(columns).astype(float)


def join_train_labels(predictions, train):
    return predictions[predictions.split == "train"].merge(
        train[["passengerid", "survived"]]
    )


def test_ingest_quarantines_invalid_lines_and_validates_headers(
    spark, odd_source, tmp_path
):
    lines = to_pandas(jobs.passenger_csv_ingest(spark, odd_source, str(tmp_path)))
    rejected = read_stored_table(tmp_path, "rejected_lines")
    assert rejected.status.value_counts().to_dict() == {
        "bad_number": 7,
        "malformed": 6,
        "no_id": 2,
    }
    assert len(read_stored_table(tmp_path, "passengers")) + len(rejected) == len(lines)
    assert read_stored_table(tmp_path, "header_checks").query(
        "not header_ok"
    ).file_name.tolist() == ["list1.csv"]


def test_rerun_overwrites_report(spark, odd_source, sample_source, tmp_path, train):
    for source in (sample_source, odd_source):
        jobs.passenger_exploration_report(spark, source, str(tmp_path))
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 9
    assert read_stored_table(tmp_path, "ticket_frequencies").n.sum() == len(train)
    assert read_stored_table(tmp_path, "sex_by_survival").query(
        "kind == 'total'"
    ).n.tolist() == [len(train)]


def test_bootstrap_intervals_approximate_binomial_quantiles(spark, odd_source, train):
    intervals = to_pandas(
        jobs.passenger_survival_intervals(spark, odd_source),
        "embarked",
        "pclass",
        "sex",
    )
    np.testing.assert_allclose(
        intervals.rate, train.groupby(["embarked", "pclass", "sex"]).survived.mean()
    )
    for n, rate, lo, hi in intervals[["n", "rate", "lo", "hi"]].itertuples(index=False):
        cdf = np.cumsum(
            [math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1)]
        )
        assert [lo * n, hi * n] == pytest.approx(
            np.searchsorted(cdf, [0.025, 0.975]), abs=1.01
        )
        assert 0 <= lo <= rate <= hi <= 1


def test_stratified_split_preserves_survival_rate(spark, odd_source, tmp_path, train):
    assignments = to_pandas(
        jobs.passenger_stratified_split(spark, odd_source, str(tmp_path))
    )
    holdout = read_stored_table(tmp_path, "holdout")
    assert set(holdout.passengerid) == set(
        assignments[assignments.role == "holdout"].passengerid
    )
    assert (
        len(holdout)
        == math.ceil(0.3 * len(train))
        == len(train) - len(read_stored_table(tmp_path, "train"))
    )
    assert abs(holdout.survived.sum() - len(holdout) * train.survived.mean()) < 1


def test_stacking_features_match_definitions(spark, odd_source, train, unlabelled):
    features = to_pandas(
        jobs.passenger_stacking_features(spark, odd_source), "passengerid"
    )
    for split, raw in (("train", train), ("test", unlabelled)):
        actual, has_age = (
            features[features.split == split].reset_index(),
            raw.age.notna(),
        )
        low = int(raw.age.mean() - raw.age.std())
        high = int(raw.age.mean() + raw.age.std())
        titles = raw.name.str.extract(r" ([A-Za-z]+)\.")[0]
        title_codes = {
            "Mr": 1,
            "Miss": 2,
            "Mrs": 3,
            "Mme": 3,
            "Master": 4,
            "Countess": 5,
            "Dr": 5,
            "Rev": 5,
        }
        assert (actual.age[has_age] == raw.age[has_age].astype(int)).all()
        assert (
            actual.age[~has_age].between(low, high - 1).all()
            and actual.age[~has_age].nunique() > 5
        )
        assert (
            actual.age_band == sum(actual.age > edge for edge in (16, 32, 48, 64))
        ).all()
        assert (
            actual.fare_band
            == sum(
                raw.fare.fillna(train.fare.median()) > edge
                for edge in (7.91, 14.454, 31)
            )
        ).all()
        assert (actual.title == titles.map(title_codes).fillna(0)).all()
        assert (actual.has_cabin == raw.cabin.notna()).all() and (
            actual.name_length == raw.name.str.len()
        ).all()
        assert (actual.sex == (raw.sex != "female")).all() and (
            actual.family_size == raw.sibsp + raw.parch + 1
        ).all()


def test_logistic_regression_converges_to_optimum(
    spark, odd_source, tmp_path, train, unlabelled
):
    predictions = to_pandas(
        jobs.passenger_logistic_regression(spark, odd_source, str(tmp_path)),
        "passengerid",
    )
    x = np.column_stack([build_basic_features(train), np.ones(len(train))])
    coefficients = np.zeros(7)
    penalty = np.diag([1] * 6 + [0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (probabilities - train.survived) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * probabilities * (1 - probabilities)) @ x + penalty, gradient
        )
    expected = 1 / (
        1
        + np.exp(-build_basic_features(unlabelled) @ coefficients[:6] - coefficients[6])
    )
    np.testing.assert_allclose(predictions.probability, expected, atol=1e-10)
    assert read_stored_table(tmp_path, "coefficients").converged.tolist() == [True] * 7


def test_linear_discriminant_matches_closed_form(
    spark, odd_source, as_if_huge, train, unlabelled
):
    negatives, positives = (
        build_basic_features(train[train.survived == label]) for label in (0, 1)
    )
    pooled_cov = (
        np.cov(negatives.T) * (len(negatives) - 1)
        + np.cov(positives.T) * (len(positives) - 1)
    ) / (len(train) - 2)
    coefficients = np.linalg.solve(
        pooled_cov, positives.mean(axis=0) - negatives.mean(axis=0)
    )
    margins = (
        build_basic_features(unlabelled)
        - (positives.mean(axis=0) + negatives.mean(axis=0)) / 2
    ) @ coefficients
    predictions = to_pandas(
        jobs.passenger_linear_discriminant(spark, odd_source), "passengerid"
    )
    np.testing.assert_allclose(
        predictions.probability,
        1 / (1 + np.exp(-margins) * len(negatives) / len(positives)),
        atol=1e-10,
    )


def test_adaboost_trace_matches_per_row_reweighting(spark, odd_source, train):
    x = build_basic_features(train)
    y = train.survived.to_numpy()
    weights, votes, expected = np.full(len(y), 1 / len(y)), np.zeros(len(y)), []
    feature_names = ["pclass", "sibsp", "parch", "sex", "age_band", "fare_band"]
    splits = [
        (name, threshold, column <= threshold)
        for name, column in zip(feature_names, x.T)
        for threshold in np.unique(column)[:-1]
    ]
    for round_no in range(1, 201):
        class_counts = [
            [np.bincount(y[mask], weights[mask], 2) for mask in (left_mask, ~left_mask)]
            for _, _, left_mask in splits
        ]
        impurities = np.array(
            [
                sum(2 * counts.prod() / counts.sum() for counts in split_counts)
                for split_counts in class_counts
            ]
        )
        best_index = np.argmax(impurities <= impurities.min() + 1e-12)
        (name, threshold, left_mask), labels = splits[best_index], [
            counts.argmax() for counts in class_counts[best_index]
        ]
        predicted = np.where(left_mask, *labels)
        error = weights[predicted != y].sum()
        alpha = 0.05 * math.log((1 - error) / error)
        weights[predicted != y] *= math.exp(alpha)
        weights /= weights.sum()
        votes += alpha * (2 * predicted - 1)
        expected.append(
            (
                round_no,
                name,
                threshold,
                *labels,
                error,
                alpha,
                ((votes > 0) == y).mean(),
            )
        )
    trace = to_pandas(jobs.passenger_adaboost_rounds(spark, odd_source), "round_no")
    pd.testing.assert_frame_equal(
        trace,
        pd.DataFrame(expected, columns=trace.columns),
        check_dtype=False,
        rtol=1e-9,
    )


def test_approximate_neighbours_have_exact_distances_and_high_recall(
    spark, odd_source, train, unlabelled
):
    def build_vectors(passengers):
        truncated = np.trunc(
            passengers[["age", "fare"]].fillna(train[["age", "fare"]].median())
        )
        return np.column_stack([build_basic_features(passengers)[:, :4], truncated])

    distances = np.square(
        build_vectors(unlabelled)[:, None] - build_vectors(train)
    ).sum(axis=2)
    result = to_pandas(
        jobs.passenger_approximate_neighbours(spark, odd_source), "passengerid", "place"
    )
    neighbours = np.searchsorted(train.passengerid, result.neighbour_id).reshape(-1, 5)
    reported_distances = result.squared_distance.to_numpy().reshape(-1, 5)
    assert (
        reported_distances == np.take_along_axis(distances, neighbours, axis=1)
    ).all() and (np.diff(reported_distances) >= 0).all()
    assert (reported_distances <= np.sort(distances)[:, 4:5]).mean() >= 0.9
    assert (
        result.predicted[::5] == (train.survived.to_numpy()[neighbours].sum(axis=1) > 2)
    ).all()


def reduce_search_grids(searches, varied_params):
    """Reduce each grid to the first and last values of ``varied_params`` and the first value of other parameters."""
    grids = {
        name: {
            param: [values[0], values[-1]] if param in varied_params else [values[0]]
            for param, values in grid.items()
        }
        for name, (_, grid) in searches.items()
    }
    return {name: (learner, grids[name]) for name, (learner, _) in searches.items()}
