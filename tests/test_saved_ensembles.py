"""Check that saved voting, stacking and claim models reproduce their scores without the training data."""

import shutil
import subprocess
import sys
from math import prod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from foldwright.plans import passengers, policies
from foldwright.sources.tables import read_table
from tests.support import to_pandas, majority_baseline_accuracy, read_stored_table


def assert_trained_and_reloaded(predictions, source):
    np.testing.assert_allclose(
        predictions.probability, predictions.original_probability, atol=1e-12
    )
    train = predictions[predictions.split == "train"].merge(
        read_stored_table(source, "passengers_train"), on="passengerid"
    )
    assert len(train) == len(read_stored_table(source, "passengers_train"))
    assert (train.predicted == train.survived).mean() > majority_baseline_accuracy(
        train.survived
    ) + 0.08


@pytest.fixture(scope="module")
def exported(spark, odd_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forest")
    return output_dir / "model", to_pandas(
        passengers.passenger_forest_export(spark, odd_source, str(output_dir))
    )


def traverse_trees(nodes, features):
    """Traverse the exported trees and return the row indices per node and the mean leaf probability per passenger."""
    nodes_by_key = {(node.tree, node.node): node for node in nodes.itertuples()}
    rows_by_node = {}
    queue = [((tree, 0), np.arange(len(features))) for tree in range(100)]
    probability_sums = np.zeros(len(features))
    feature_values = {name: column.to_numpy() for name, column in features.items()}
    for key, rows in queue:
        assert key not in rows_by_node
        node, rows_by_node[key] = nodes_by_key[key], rows
        if np.isnan(node.probability):
            left_mask = feature_values[node.feature][rows] <= node.threshold
            queue += [
                ((node.tree, node.left_node), rows[left_mask]),
                ((node.tree, node.right_node), rows[~left_mask]),
            ]
        else:
            probability_sums[rows] += node.probability
    return rows_by_node, probability_sums / 100


def test_exported_nodes_form_trees_that_predict_survival(spark, odd_source, exported):
    nodes = exported[1]
    features = to_pandas(passengers.passenger_banded_features(spark, odd_source))
    rows_by_node, probabilities = traverse_trees(nodes, features)
    counts = {
        key: (len(rows), features.survived.to_numpy()[rows].sum())
        for key, rows in rows_by_node.items()
    }
    assert counts == {
        (node.tree, node.node): (node.n, node.survivors) for node in nodes.itertuples()
    }
    assert nodes.n.min() > 0 and nodes.groupby("tree").size().nunique() > 1
    is_leaf = nodes.probability.between(0, 1)
    assert (
        nodes[["feature", "threshold", "left_node", "right_node"]]
        .isna()
        .eq(is_leaf, axis=0)
        .all(axis=None)
    )
    assert (
        (probabilities > 0.5) == features.survived
    ).mean() > majority_baseline_accuracy(features.survived) + 0.08
