"""Passenger classification with k-nearest neighbours (k-NN)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, transform

from foldwright.learning.cases import Cases
from foldwright.operators.frames import (
    create_local_table,
    filter_split,
    columns_to_array,
)
from foldwright.operators.hashed_neighbours import LshNeighbours
from foldwright.operators.imputation import Imputer
from foldwright.operators.neighbours import attach_neighbours, nearest_neighbours
from foldwright.operators.ordering import running_totals
from foldwright.plans.passengers.coding import (
    BASIC_FEATURES,
    is_female,
    with_basic_features,
)
from foldwright.plans.passengers.features import (
    WIDE_CATEGORICAL_FEATURES,
    WIDE_NUMERIC_FEATURES,
    WideFeatures,
)
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import read_train_test, read_table

_NUM_NEIGHBOURS = 5
_MAX_SWEEP_NEIGHBOURS = 10
_POSITIVE_VOTES_SQL = "aggregate(labels, 0, (votes, label) -> votes + label)"
_MAJORITY_VOTE_SQL = f"int(2 * {_POSITIVE_VOTES_SQL} > size(labels))"


def _find_test_neighbours(spark: SparkSession, source: str, probe: float) -> DataFrame:
    """Find each test passenger's neighbours by class, family counts, sex, and age and fare truncated to integers."""
    train, test = read_train_test(spark, source, "passengers")
    imputer = Imputer.fit(train, median=["age", "fare"])

    def with_feature_vector(passengers: DataFrame) -> DataFrame:
        integer_columns = {
            name: coalesce(col(name).cast("bigint"), lit(0)) for name in ("age", "fare")
        }
        encoded = imputer.transform(passengers).withColumns(
            {**integer_columns, "sex": is_female()}
        )
        return encoded.withColumn(
            "features",
            columns_to_array(["pclass", "sibsp", "parch", "sex", "age", "fare"]),
        )

    points = with_feature_vector(train).selectExpr(
        "passengerid AS id", "features", "survived AS label"
    )
    return attach_neighbours(
        with_feature_vector(test).select("passengerid", "features"),
        points,
        "passengerid",
        _NUM_NEIGHBOURS,
        probe,
    )


def passenger_nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Classify each test passenger by majority vote of its five nearest training neighbours, using exact search."""
    return _find_test_neighbours(spark, source, probe=1.0).selectExpr(
        "passengerid",
        f"coalesce({_POSITIVE_VOTES_SQL}, 0) AS votes",
        f"coalesce({_MAJORITY_VOTE_SQL}, 0) AS predicted",
        "get(ids, 0) AS nearest_id",
        "bigint(try_element_at(distances, -1)) AS last_squared_distance",
    )


def passenger_approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """List five approximate nearest neighbours per test passenger, rarely probing beyond the query's own cell."""
    neighbours = _find_test_neighbours(spark, source, probe=0.3)
    return neighbours.selectExpr(
        "*",
        f"{_MAJORITY_VOTE_SQL} AS predicted",
        "posexplode(ids) AS (slot, neighbour_id)",
    ).selectExpr(
        "passengerid",
        "slot + 1 AS place",
        "neighbour_id",
        "bigint(distances[slot]) AS squared_distance",
        "labels[slot] AS neighbour_survived",
        "predicted",
    )


def passenger_wide_neighbours(
    spark: SparkSession, source: str, output: str | None = None, recall: float = 0.95
) -> DataFrame:
    """Classify test passengers with approximate 5-NN on the wide features, using locality-sensitive hashing.

    Writes ``recall_audit``: the share of a sample's returned neighbours within the true fifth-nearest distance.
    """
    wide = WideFeatures.build(*read_train_test(spark, source, "passengers"))
    vectors = wide.compact.withColumns(
        {
            "features": columns_to_array(WIDE_NUMERIC_FEATURES),
            "indicators": array(*WIDE_CATEGORICAL_FEATURES),
        }
    )
    # Age is null after imputation only if all ages are missing, so filling with zero does not affect distances.
    vectors = vectors.withColumn(
        "features", transform("features", lambda x: coalesce(x, lit(0.0)))
    )
    points = filter_split(vectors, "train").withColumnsRenamed(
        {"passengerid": "id", "survived": "label"}
    )
    queries = filter_split(vectors, "test").select(
        "passengerid", "features", "indicators"
    )
    neighbours, *audit = LshNeighbours(_NUM_NEIGHBOURS, recall).attach(
        queries, "passengerid", points
    )
    Outputs(spark, output).table(
        "recall_audit",
        create_local_table(spark, [audit], "recall double, audited int, tables int"),
    )
    neighbour_exprs = "ids AS neighbour_ids", "distances AS squared_distances"
    return neighbours.selectExpr(
        "passengerid",
        *neighbour_exprs,
        f"{_POSITIVE_VOTES_SQL} AS votes",
        f"{_MAJORITY_VOTE_SQL} AS predicted",
    )


def passenger_neighbour_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate k-NN accuracy for k from 1 to 10 on a stratified 30% holdout, using a single neighbour search."""
    passengers = with_basic_features(read_table(spark, source, "passengers_train"))
    passengers = passengers.select("passengerid", "survived", *BASIC_FEATURES)
    numbered = running_totals(
        passengers, ["survived"], ["passengerid"], {"rows": lit(1)}
    )
    cases = Cases.of(
        numbered,
        "passengerid",
        BASIC_FEATURES,
        "survived",
        expr("int(rows_before % 10 < 3)"),
    )
    candidates = cases.rows.filter("part = 0").withColumnRenamed("passengerid", "id")
    holdout = cases.table.filter("part = 1").selectExpr(
        "case AS query", "features", "0 AS pool", "label", "weight"
    )
    neighbours = holdout.join(
        nearest_neighbours(candidates, holdout, _MAX_SWEEP_NEIGHBOURS), "query", "left"
    )
    top_k_labels = neighbours.withColumn(
        "k", expr(f"explode(sequence(1, {_MAX_SWEEP_NEIGHBOURS}))")
    ).selectExpr("k", "weight", "label AS truth", "slice(labels, 1, k) AS labels")
    correct_count = expr(
        f"sum(IF(coalesce({_MAJORITY_VOTE_SQL}, 0) = truth, weight, 0))"
    )
    counts = {
        k: (n, correct)
        for k, n, correct in top_k_labels.groupBy("k")
        .agg(F.sum("weight"), correct_count)
        .collect()
    }
    counts = {k: counts.get(k, (0, 0)) for k in range(1, _MAX_SWEEP_NEIGHBOURS + 1)}
    best_k = max(counts, key=lambda k: counts[k][1])
    records = [
        (k, n, correct, correct / n if n else None, k == best_k)
        for k, (n, correct) in counts.items()
    ]
    return create_local_table(
        spark, records, "k int, n bigint, correct bigint, accuracy double, best boolean"
    )
