"""Candidate split thresholds for tree models. Each fit derives them from its own training rows, without labels."""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode, expr

from foldwright.functions.sql_text import array_of
from foldwright.learning.cases import Cases
from foldwright.operators.ordering import running_totals

_CUT_SENTINEL = 1e300


class HistogramLayout(NamedTuple):
    """Layout of a histogram with ``width`` slots: column indices, their start offsets and their bin counts."""

    width: int
    columns: np.ndarray
    starts: np.ndarray
    bins: np.ndarray


class Binning:
    """Discretizes features into columns of bin indices. A value's bin is the number of thresholds below it.

    A constant feature gets no column. A feature with nulls gets two, one ordering nulls first and one ordering them
    last, so that a tree can send them to either side of a split (Twala, Jones and Hand, 2008).
    """

    def __init__(self, features: int, columns: Sequence[tuple[int, float, np.ndarray]]):
        self.features = features
        self.feature_of_column = np.array(
            [feature for feature, _, _ in columns], dtype=np.intp
        )
        self.null_values = [null_value for _, null_value, _ in columns]
        self.values = [values for _, _, values in columns]
        self.cuts = [(values[:-1] + values[1:]) / 2 for values in self.values]
        threshold_counts = np.array(
            [len(values) - 1 for values in self.values], dtype=np.intp
        )
        self.first_cut = np.cumsum(threshold_counts) - threshold_counts
        self.column_of_cut = np.repeat(np.arange(len(columns)), threshold_counts)
        self.feature_of_cut = self.feature_of_column[self.column_of_cut]
        self.bin_of_cut = (
            np.arange(threshold_counts.sum()) - self.first_cut[self.column_of_cut]
        )
        self.end_of_column = np.cumsum(threshold_counts)[self.column_of_cut]
        self._bins = threshold_counts + 1
        self.layout = HistogramLayout(
            len(self.column_of_cut) + 1,
            np.arange(len(columns)),
            self.first_cut,
            self._bins,
        )

    def limited_to(self, features: Sequence[int]) -> Binning:
        """Return a copy with the same histogram offsets that counts and splits only on the given features."""
        restricted = copy.copy(self)
        active_columns = np.flatnonzero(
            np.bincount(features, minlength=self.features)[self.feature_of_column]
        )
        restricted.layout = HistogramLayout(
            self.layout.width,
            active_columns,
            self.first_cut[active_columns],
            self._bins[active_columns],
        )
        return restricted

    @classmethod
    def fit(
        cls, cases: Cases, max_bins: int, training_sets: Sequence[Collection[int]]
    ) -> list[Binning]:
        """Fit a binning for each set of training parts, reusing one aggregation of value counts per part.

        Thresholds lie between all distinct values if a feature has at most ``max_bins``, and between exact
        quantiles otherwise.
        """
        train_df = cases.table.filter(
            col("part").isin(list(set().union(*training_sets)))
        )
        values_df = train_df.selectExpr(
            "posexplode(features) AS (feature, value)", "part", "weight"
        )
        part_counts_df = values_df.groupBy("feature", "value", "part").agg(
            F.sum("weight").alias("n")
        )
        part_arrays = [array_of(map(str, parts), "int") for parts in training_sets]
        membership_exprs = [
            f"IF(array_contains({parts}, part), {index}, NULL)"
            for index, parts in enumerate(part_arrays)
        ]
        exploded_df = part_counts_df.withColumn(
            "training", explode(array_compact(expr(array_of(membership_exprs, "int"))))
        )
        counts_df = exploded_df.groupBy("training", "feature", "value").agg(
            F.sum("n").alias("n")
        )
        measures = {
            "n": expr("IF(value IS NULL, 0, n)"),
            "levels": expr("int(value IS NOT NULL)"),
        }
        quantiles_df = running_totals(
            counts_df, ["training", "feature"], ["value"], measures
        ).filter(
            f"CASE WHEN value IS NULL OR levels_total <= {max_bins} OR levels_before = 0 THEN true "
            f"ELSE (n_before + n) * {max_bins - 1} DIV n_total > n_before * {max_bins - 1} DIV n_total END"
        )
        bin_values = defaultdict(list)
        columns = [[] for _ in training_sets]
        for row in (
            quantiles_df.select("training", "feature", "value").toArrow().to_pylist()
        ):
            bin_values[row["training"], row["feature"]].append(row["value"])
        for (training_index, feature), values in sorted(bin_values.items()):
            null_values = (
                [-_CUT_SENTINEL, _CUT_SENTINEL] if None in values else [-_CUT_SENTINEL]
            )
            for null_value in null_values[: len(values) - 1]:
                columns[training_index].append(
                    (
                        feature,
                        null_value,
                        np.sort([null_value if v is None else v for v in values]),
                    )
                )
        return [cls(len(cases.names), column_specs) for column_specs in columns]

    def empty(self, num_rows: int) -> np.ndarray:
        """Allocate an uninitialized matrix of bin indices, column-major to match how trees read it."""
        return np.empty(
            (num_rows, len(self.values)),
            np.min_scalar_type(max(map(len, self.values), default=0)),
            order="F",
        )

    def bins_of(self, column: int, values: np.ndarray) -> np.ndarray:
        """Map values to bins, treating NaN as null. Thresholds are midpoints of the values selected in fitting."""
        return np.searchsorted(
            self.cuts[column],
            np.where(np.isnan(values), self.null_values[column], values),
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Bin a feature matrix."""
        features, binned = np.asfortranarray(features), self.empty(len(features))
        for column, feature in enumerate(self.feature_of_column):
            binned[:, column] = self.bins_of(column, features[:, feature])
        return binned


class SharedBinEncoding:
    """An encoding that merges the thresholds of several binnings, so that features are stored only once.

    Code 0 represents null; the other codes index the intervals between a feature's merged thresholds.
    """

    def __init__(self, binnings: Sequence[Binning]):
        thresholds_by_feature = [[np.empty(0)] for _ in range(binnings[0].features)]
        for binning in binnings:
            for feature, thresholds in zip(binning.feature_of_column, binning.cuts):
                thresholds_by_feature[feature].append(thresholds)
        self._cuts = [
            np.unique(np.concatenate(thresholds))
            for thresholds in thresholds_by_feature
        ]

    def apply(self, features: np.ndarray) -> list[np.ndarray]:
        """Encode each feature as a column of codes, using the smallest dtype that fits."""
        return [
            np.where(
                np.isnan(values), 0, np.searchsorted(thresholds, values) + 1
            ).astype(np.min_scalar_type(len(thresholds) + 1))
            for thresholds, values in zip(self._cuts, np.asfortranarray(features).T)
        ]

    def bins_by_code(self, binning: Binning) -> list[np.ndarray]:
        """Build a code-to-bin lookup table for each column of one of the merged binnings."""
        representative_values = [
            np.concatenate([[np.nan], thresholds, [_CUT_SENTINEL / 4]])
            for thresholds in self._cuts
        ]
        bin_dtype = binning.empty(0).dtype
        features = binning.feature_of_column
        return [
            binning.bins_of(column, representative_values[feature]).astype(bin_dtype)
            for column, feature in enumerate(features)
        ]
