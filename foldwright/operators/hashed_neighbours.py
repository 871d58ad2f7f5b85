"""Approximate nearest-neighbour join of two large, high-dimensional tables using locality-sensitive hashing (LSH).

Each hash table projects rows onto random directions and quantises the projections (Datar et al., 2004). A row's hash
key interleaves the bits of its bin indices (Z-order), so nearby rows tend to share a long prefix at any distance
scale (Tao et al., 2009). Points are sorted by key and split into equal-frequency buckets. Dense regions therefore get
narrower buckets, and the number of candidates per query is independent of the input size.

Recall is measured against a brute-force search for a sample of the queries. Until it reaches the target, the search
adds hash tables and probes more adjacent buckets, eventually becoming an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from foldwright.arrow import to_matrix
from foldwright.functions.randomness import random_sort_key
from foldwright.operators.joins import LookupTable, salt_hot_keys
from foldwright.operators.ordering import running_totals
from foldwright.session import rows_per_task
from foldwright.workspace import checkpoint, run_concurrently, ship_package

_FEATURE_COLUMNS = ["features", "indicators"]
_MATCH_SCHEMA = "query bigint, distance double, id bigint, label int"
_NO_INDICATOR = 0
_BITS_PER_PROJECTION = 40
_MAX_DISTANCES_PER_BATCH = 500_000


class NeighbourSearchResult(NamedTuple):
    """Rows with their neighbours, the ``recall`` on a sample of ``audited`` rows, and the number of hash ``tables``."""

    rows: DataFrame
    recall: float
    audited: int
    tables: int


@dataclass(frozen=True)
class LshNeighbours:
    """Approximate Euclidean k-NN search. ``recall`` is the target fraction of results within the true k-th distance.

    A feature vector consists of a numeric ``features`` array and an ``indicators`` array holding each categorical
    column's level, or null. Levels are treated as one-hot encoded, but the encoding is never materialised, so
    cardinality is unlimited. ``audited`` is the maximum sample size used to measure recall.
    """

    k: int = 5
    recall: float = 0.95
    tables: int = 4
    projections: int = 8
    bucket_size: int = 512
    audited: int = 500
    seed: int = 0

    def attach(
        self, df: DataFrame, id_column: str, points: DataFrame
    ) -> NeighbourSearchResult:
        """Replace each row's feature columns with the ``ids``, squared ``distances`` and ``labels`` of its neighbours.

        ``points`` must have a bigint id and an int label. The arrays are sorted by ascending distance and have fewer
        than k elements only if there are fewer than k points. Queries are deduplicated by feature vector, and at most
        k identical points are retained, since no more can appear in a result.
        """
        spark, df, points = (
            df.sparkSession,
            _hash_levels(df),
            _hash_levels(points.select("id", "label", *_FEATURE_COLUMNS)),
        )
        ship_package(spark)
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64(*_FEATURE_COLUMNS), *_FEATURE_COLUMNS).orderBy(
                "id"
            )
        )
        points, queries = run_concurrently(
            spark,
            lambda: checkpoint(
                points.withColumn("copy", duplicate_rank)
                .filter(col("copy") <= self.k)
                .drop("copy")
            ),
            lambda: checkpoint(
                df.groupBy(*_FEATURE_COLUMNS).agg(
                    F.min(id_column).cast("bigint").alias("id")
                )
            ),
        )
        sample_df = (
            df.orderBy(random_sort_key("recall audit", id_column))
            .select(*_FEATURE_COLUMNS)
            .limit(self.audited)
        )
        audit = _RecallAudit.of(
            queries.join(broadcast(sample_df), _FEATURE_COLUMNS).toArrow(),
            points,
            self.k,
        )

        combined_df = points.withColumn("is_point", lit(1)).unionByName(
            queries.withColumn("is_point", lit(0)), True
        )
        squared_norm = aggregate(
            "features", size("indicators").cast("double"), lambda acc, x: acc + x * x
        )
        num_points, max_norm = combined_df.select(
            F.sum("is_point"), sqrt(F.max(squared_norm))
        ).first()
        num_buckets = max(1, (num_points or 0) // max(self.bucket_size, self.k))
        top_k_df = None
        num_tables = 0
        for probe_radius in (2**iteration - 1 for iteration in count()):
            is_exact = probe_radius >= num_buckets - 1
            table_ids = range(
                num_tables, num_tables := num_tables + (1 if is_exact else self.tables)
            )
            matches_df = self._matches(
                self._keyed(combined_df, table_ids, max_norm or 1.0),
                num_buckets,
                probe_radius,
            )
            if top_k_df is not None:
                matches_df = matches_df.union(
                    top_k_df.selectExpr("query", "inline(nearest)")
                )
            top_k_df = checkpoint(_merge_top_k(matches_df, self.k))
            recall, standard_error = audit.measure(top_k_df)
            if is_exact or recall - 2 * standard_error >= self.recall:
                break

        output_fields = {"ids": "id", "distances": "distance", "labels": "label"}
        neighbours_df = queries.join(top_k_df, col("id") == col("query")).select(
            *_FEATURE_COLUMNS, "nearest"
        )
        result_df = LookupTable.of(neighbours_df).attach(
            df, _FEATURE_COLUMNS, id_column
        )
        result_df = result_df.withColumns(
            {
                name: coalesce(f"nearest.{field}", array())
                for name, field in output_fields.items()
            }
        )
        return NeighbourSearchResult(
            result_df.drop(*_FEATURE_COLUMNS, "nearest"),
            recall,
            len(audit.queries),
            num_tables,
        )

    def _keyed(self, df: DataFrame, table_ids: range, max_norm: float) -> DataFrame:
        """Replicate each row per hash ``table`` and add its hash ``key`` for that table."""

        def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table_id in table_ids:
                    keyed_batch = batch.append_column(
                        "key",
                        _keys(batch, (self.seed, table_id), self.projections, max_norm),
                    )
                    yield keyed_batch.append_column(
                        "table", pa.array(np.full(len(batch), table_id, np.int32))
                    )

        return df.mapInArrow(
            hash_rows, f"{df.schema.toNullable().toDDL()}, key binary, table int"
        )

    def _matches(
        self, keyed_df: DataFrame, num_buckets: int, probe_radius: int
    ) -> DataFrame:
        """Find each query's k nearest points in every bucket within ``probe_radius`` of its own, per hash table."""
        spark = keyed_df.sparkSession
        bucket_size = max(self.bucket_size, self.k)
        ranked_df = running_totals(
            keyed_df, ["table"], ["key", "is_point", "id"], {"points": col("is_point")}
        )
        bucket = expr(
            f"least(points_before DIV {bucket_size}, {num_buckets - 1})"
        ).alias("bucket")
        bucketed_df = checkpoint(
            ranked_df.select(
                "table", bucket, "is_point", "id", "label", *_FEATURE_COLUMNS
            )
        )
        probed_buckets = expr(
            f"explode(sequence(greatest(bucket - {probe_radius}, 0), least(bucket + {probe_radius}, {num_buckets - 1})))"
        )
        query_side = bucketed_df.filter("is_point = 0").withColumn(
            "bucket", probed_buckets
        )
        salted_dfs = salt_hot_keys(
            query_side,
            bucketed_df.filter("is_point = 1"),
            ["table", "bucket"],
            "id",
            rows_per_task(spark),
        )

        def search_bucket(queries: pa.Table, points: pa.Table) -> pa.Table:
            return _find_k_nearest(queries, points, self.k)

        # Both sides share the same lineage, so alias their columns to avoid ambiguous references.
        aliased_dfs = (
            df.select(*[col(name).alias(name) for name in df.columns])
            for df in salted_dfs
        )
        query_side, point_side = (
            df.groupBy("table", "bucket", "_piece") for df in aliased_dfs
        )
        return query_side.cogroup(point_side).applyInArrow(search_bucket, _MATCH_SCHEMA)


@dataclass(frozen=True)
class _RecallAudit:
    """Sampled queries and their ground-truth neighbour distances, computed in one scan of all points."""

    queries: list[int]
    truth: Mapping[int, list[float]]

    @classmethod
    def of(cls, sample: pa.Table, points: DataFrame, k: int) -> _RecallAudit:
        distinct_queries = sample.take(
            np.unique(sample["id"].to_numpy(), return_index=True)[1]
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    distinct_queries, pa.Table.from_batches([batch]), k
                ).to_batches()

        ground_truth_df = _merge_top_k(
            points.mapInArrow(search_batches, _MATCH_SCHEMA), k
        ).select("query", "nearest.distance")
        return cls(sample["id"].to_pylist(), dict(ground_truth_df.collect()))

    def measure(self, top_k_df: DataFrame) -> tuple[float, float]:
        """Return the recall (the fraction of neighbours within the true k-th distance) and its standard error."""
        if not self.truth:
            return 1.0, 0.0
        sample_df = top_k_df.filter(f"query IN ({', '.join(map(str, self.truth))})")
        distances = dict(sample_df.select("query", "nearest.distance").collect())
        recalls = [
            np.mean(np.array(distances[query]) <= self.truth[query][-1] * (1 + 1e-12))
            for query in self.queries
        ]
        return float(np.mean(recalls)), float(np.std(recalls)) / math.sqrt(len(recalls))


def _hash_levels(df: DataFrame) -> DataFrame:
    """Replace the categorical levels in ``indicators`` with their hashes."""
    hash_expr = (
        f"(level, place) -> IF(level IS NULL, {_NO_INDICATOR}, xxhash64(place, level))"
    )
    return df.withColumn("indicators", expr(f"transform(indicators, {hash_expr})"))


def _keys(
    batch: pa.RecordBatch, seed: tuple[int, int], num_projections: int, max_norm: float
) -> pa.Array:
    """Compute each row's LSH key. A level's projection weights are seeded by its hash, so no vocabulary is needed."""
    rng, features, indicators = np.random.default_rng(seed), *(
        to_matrix(batch[name]) for name in _FEATURE_COLUMNS
    )
    projected = features @ rng.normal(size=(features.shape[1], num_projections))
    for column in indicators.T:
        level_hashes, level_indices = np.unique(
            column.astype(np.uint64), return_inverse=True
        )
        weights = [
            np.random.default_rng([*seed, level_hash]).normal(size=num_projections)
            for level_hash in level_hashes.tolist()
        ]
        projected += (np.array(weights) * (level_hashes != _NO_INDICATOR)[:, None])[
            level_indices
        ]
    # Each projection is Gaussian with standard deviation equal to the row's norm, so wraparound is rare.
    normalised = (projected / (16 * max_norm) + rng.random(num_projections)) % 1
    bin_indices = (normalised * 2**_BITS_PER_PROJECTION).astype(">u8")
    bits = np.unpackbits(bin_indices[:, :, None].view(np.uint8), axis=2)[
        :, :, -_BITS_PER_PROJECTION:
    ]
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1)
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _find_k_nearest(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Select each query's k nearest points using inner products, then compute their squared distances directly."""
    k = min(k, len(points)) if len(queries) else 0
    indices = np.empty((len(queries), k), np.intp)
    distances = np.empty((len(queries), k))
    if k:
        (x, x_levels), (y, y_levels) = (
            [to_matrix(table[name]) for name in _FEATURE_COLUMNS]
            for table in (queries, points)
        )
        x_nnz, y_nnz = (
            np.count_nonzero(levels != _NO_INDICATOR, axis=1)
            for levels in (x_levels, y_levels)
        )
        centre = np.median(y, axis=0)
        batch_size = _MAX_DISTANCES_PER_BATCH // len(y) + 1
        y_centred = y - centre
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(x), batch_size)
        ):
            one_hot_distances = x_nnz[batch, None] + y_nnz
            for x_column, y_column in zip(x_levels[batch].T, y_levels.T):
                one_hot_distances -= 2 * (
                    (x_column[:, None] == y_column) & (y_column != _NO_INDICATOR)
                ).view(np.int8)
            scores = (
                np.square(y_centred).sum(axis=1)
                - 2 * (x[batch] - centre) @ y_centred.T
                + one_hot_distances
            )
            indices[batch] = np.argpartition(scores, k - 1, axis=1)[:, :k]
            distances[batch] = np.square(x[batch, None] - y[indices[batch]]).sum(axis=2)
            distances[batch] += np.take_along_axis(
                one_hot_distances, indices[batch], axis=1
            )
    neighbour_columns = {
        name: points[name].take(indices.ravel()) for name in ("id", "label")
    }
    return pa.table(
        {
            "query": queries["id"].to_numpy().repeat(k),
            "distance": distances.ravel(),
            **neighbour_columns,
        }
    )


def _merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    top_k = F.slice(sort_array(collect_set(struct("distance", "id", "label"))), 1, k)
    return matches_df.groupBy("query").agg(top_k.alias("nearest"))
