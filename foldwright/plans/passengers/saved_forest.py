"""A random forest survival classifier, saved as plain tables for inspection, sharing and scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwright.arrow import to_matrix
from foldwright.learning.cases import Cases
from foldwright.learning.forests import Forest
from foldwright.learning.model_tables import Group, TreeTable, load_models, model_tables
from foldwright.learning.saving import SavedModel, save_model
from foldwright.learning.validation import (
    Classifier,
    predicted_label,
    with_probabilities,
)
from foldwright.operators.frames import columns_to_array
from foldwright.plans.passengers.features import (
    BANDED_FEATURES,
    passenger_banded_features,
    with_banded_features,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_table

_MODEL_NAME = "forest"
_ROUNDING_TOLERANCE = 1e-12


def passenger_forest_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 100,
    bins: int = 32,
) -> DataFrame:
    """Fit a random forest on the binned features, save it as tables under ``model``, and return the saved nodes.

    A passenger goes to ``left_node`` if its ``feature`` is at most the ``threshold``, and a leaf has a survival
    ``probability``. ``n`` and ``survivors`` count the training passengers that reach a node. Raises ``RuntimeError``
    if the reloaded and fitted models score any training passenger differently.
    """
    cases = Cases.of(
        passenger_banded_features(spark, source),
        "passengerid",
        BANDED_FEATURES,
        "survived",
    )
    fitted_model = Classifier.fit(
        cases, Forest(trees=trees, bins=bins, trees_per_pass=100), may_copy=False
    )
    model_dir = Outputs(spark, output).claim("model")
    save_model(
        spark,
        model_dir,
        **model_tables(spark, {_MODEL_NAME: Group(BANDED_FEATURES, [fitted_model])}),
    )

    saved_model = SavedModel.newest(spark, model_dir)
    (loaded_model,) = load_models(saved_model, {_MODEL_NAME: BANDED_FEATURES})[
        _MODEL_NAME
    ]
    scored = with_probabilities(cases.table, {"both": [fitted_model, loaded_model]})
    if mismatch_count := scored.filter(
        F.abs(col("both")[0] - col("both")[1]) > _ROUNDING_TOLERANCE
    ).count():
        raise RuntimeError(
            f"the saved forest scores {mismatch_count} kinds of passenger otherwise than the fitted one"
        )
    # Use a sort-merge join: both sides have one row per node, so neither is worth broadcasting.
    nodes = (
        saved_model.table("nodes")
        .hint("merge")
        .join(_count_node_samples(cases, loaded_model), ["tree", "node"])
    )
    split_columns = "feature", "threshold", "left_node", "right_node"
    return nodes.select(
        "tree",
        "node",
        *split_columns,
        col("value").alias("probability"),
        "n",
        "survivors",
    )


def score_passenger_forest(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Score the test passengers with the forest saved in the ``model`` directory."""
    forest = load_models(
        SavedModel.newest(spark, model), {_MODEL_NAME: BANDED_FEATURES}
    )
    passengers = with_banded_features(read_table(spark, source, "passengers_test"))
    scored = with_probabilities(
        passengers.select(
            "passengerid", columns_to_array(BANDED_FEATURES).alias("features")
        ),
        forest,
    )
    probability = col(_MODEL_NAME)[0]
    return scored.withColumns(
        {"probability": probability, "predicted": predicted_label(probability)}
    ).drop(_MODEL_NAME)


def _count_node_samples(cases: Cases, forest: TreeTable) -> DataFrame:
    """Count the passengers and survivors reaching each node, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_counts = np.zeros((len(forest.node), 2), np.int64)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in forest.pieces(len(batch))
        ):
            nodes_by_depth = np.array(forest.levels(to_matrix(chunk["features"])))
            is_new_node = np.diff(nodes_by_depth, axis=0, prepend=-1) != 0
            labels, weights = (
                chunk[name].to_numpy()[is_new_node.nonzero()[-1]]
                for name in ("label", "weight")
            )
            np.add.at(label_counts, (nodes_by_depth[is_new_node], labels), weights)
        counts = {
            "tree": forest.tree,
            "node": forest.node,
            "n": label_counts.sum(axis=1),
            "survivors": label_counts[:, 1],
        }
        yield pa.record_batch(counts).filter(counts["n"] > 0)

    partial_counts = cases.table.mapInArrow(
        count_partition, "tree int, node bigint, n bigint, survivors bigint"
    )
    return partial_counts.groupBy("tree", "node").agg(
        *[F.sum(name).alias(name) for name in ("n", "survivors")]
    )
