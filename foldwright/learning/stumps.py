"""AdaBoost over decision stumps, trained from aggregates, for low-cardinality features.

Boosting tends to reuse the same few splits, so each scan also groups its sums by the side of each recent split. A round
that reuses one of those splits only reweights whole groups, which gives exact sums for the next round without a rescan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from foldwright.functions.sql_text import literal
from foldwright.learning.cases import UNLABELLED, Cases
from foldwright.operators.frames import collect_small
from foldwright.session import rows_per_task

_IMPURITY_TOLERANCE = 1e-12
_WEIGHT_TOLERANCE = 1e-13
_SUMS_PER_SCAN = 1 << 15

# A (feature index, threshold) pair.
Split = tuple[int, float]
# The weights of labels 0 and 1, by feature and value.
Counts = Mapping[int, Mapping[float, tuple[float, float]]]


class Stump(NamedTuple):
    """A split ``feature <= threshold`` with its leaf labels, error, vote weight (``say``) and staged accuracy."""

    feature: int
    threshold: float
    left_label: int
    right_label: int
    error: float
    say: float = 0.0
    accuracy: float = 0.0

    @property
    def split(self) -> Split:
        return self.feature, self.threshold

    @property
    def votes(self) -> np.ndarray:
        """Margin contributions of the left and right leaves. Positive values favour label 1."""
        return self.say * (2 * np.array([self.left_label, self.right_label]) - 1)


@dataclass(frozen=True)
class _WeightSums:
    """Boosting weights by group, cell and label, normalized to sum to 1. A cell is a (feature, value) pair.

    Bit n of a group's index encodes which side of the n-th ``tracked`` split its cases fall on.
    """

    weights: np.ndarray
    cells: Sequence[tuple[int, float]]
    tracked: Sequence[Split]
    log_scale: float

    @classmethod
    def scan(
        cls,
        df: DataFrame,
        stumps: Sequence[Stump],
        tracked_splits: Sequence[Split],
        log_scale: float,
    ) -> _WeightSums:
        """Aggregate the case weights after boosting with ``stumps``. ``log_scale`` estimates the log of their total."""
        group_sql = (
            " + ".join(
                f"shiftleft({_split_side_sql(split)}, {bit})"
                for bit, split in enumerate(tracked_splits)
            )
            or "0"
        )
        margin_sql = " + ".join(
            f"{_double_array_sql(votes[-1])}[{_split_side_sql(split)}]"
            for split, votes in _compute_cumulative_votes(stumps).items()
        )
        weight_sql = f"weight * exp((0.5D - label) * ({margin_sql or '0D'}) - {literal(log_scale)}) AS boosted"
        weighted_df = df.selectExpr(
            "features", "label", f"{group_sql} AS sides", weight_sql
        )
        exploded_df = weighted_df.selectExpr(
            "*", "posexplode(features) AS (feature, value)"
        )
        rows = collect_small(
            exploded_df.groupBy("feature", "value", "sides", "label").sum("boosted"),
            "feature values",
        )
        cell_indices = {
            cell: index for index, cell in enumerate(sorted({row[:2] for row in rows}))
        }
        weights = np.zeros((1 << len(tracked_splits), len(cell_indices), 2))
        for feature, value, sides, label, weight in rows:
            weights[sides, cell_indices[feature, value], label] = weight
        return cls(weights, list(cell_indices), tracked_splits, log_scale)._times(1.0)

    def after(self, df: DataFrame, stumps: Sequence[Stump]) -> _WeightSums:
        """Return the sums reweighted by the last stump, rescanning only if its split is not tracked."""
        last_stump = stumps[-1]
        if last_stump.split in self.tracked:
            sides = (
                np.arange(len(self.weights)) >> self.tracked.index(last_stump.split) & 1
            )
            return self._times(
                np.exp(np.outer(last_stump.votes[sides], [0.5, -0.5]))[:, None]
            )
        recent_splits = list(dict.fromkeys(stump.split for stump in reversed(stumps)))
        max_tracked = max(0, (_SUMS_PER_SCAN // (2 * len(self.cells))).bit_length() - 1)
        return self.scan(df, stumps, recent_splits[:max_tracked], self.log_scale)

    def by_value(self) -> Counts:
        counts = defaultdict(dict)
        for (feature, value), label_weights in zip(
            self.cells, self.weights.sum(axis=0).tolist()
        ):
            counts[feature][value] = tuple(label_weights)
        return counts

    def _times(self, factors: np.ndarray | float) -> _WeightSums:
        weights = self.weights * factors
        total = weights.sum() or 1.0
        return replace(
            self, weights=weights / total, log_scale=self.log_scale + math.log(total)
        )


def boost_stumps(cases: Cases, rounds: int, rate: float) -> list[Stump]:
    """Train AdaBoost stumps, choosing the split with the lowest weighted Gini impurity in each round.

    Ties go to the earlier feature and value. Case weights are derived from the current margin, so no data is rewritten
    between rounds. Training stops early, without adding a stump, if a round has no candidate split or zero error.
    """
    cases.check_complete()
    num_partitions = cases.labelled // rows_per_task(cases.table.sparkSession) + 1
    labelled_df = cases.table.filter(f"part != {UNLABELLED}").coalesce(num_partitions)
    stumps = []
    sums = _WeightSums.scan(labelled_df, stumps, [], 0.0)
    while (
        len(stumps) < rounds
        and (stump := _find_best_stump(sums.by_value()))
        and stump.error
    ):
        stumps.append(
            stump._replace(say=rate * math.log((1 - stump.error) / stump.error))
        )
        sums = sums.after(labelled_df, stumps)
    return _add_accuracies(labelled_df, stumps) if stumps else []


def _add_accuracies(df: DataFrame, stumps: Sequence[Stump]) -> list[Stump]:
    """Compute the ensemble's weighted accuracy after each round, in a single scan."""
    cumulative_votes = _compute_cumulative_votes(stumps).items()
    margin_sql = " + ".join(
        f"{_double_array_sql(votes)}[2 * step + {_split_side_sql(split)}]"
        for split, votes in cumulative_votes
    )
    accuracy_expr = expr(
        f"sum(weight * int(int({margin_sql} > {literal(_WEIGHT_TOLERANCE)}) = label)) / sum(weight)"
    )
    steps_df = df.withColumn("step", explode(sequence(lit(0), lit(len(stumps) - 1))))
    accuracies = dict(steps_df.groupBy("step").agg(accuracy_expr).collect())
    return [
        stump._replace(accuracy=accuracies[step]) for step, stump in enumerate(stumps)
    ]


def _compute_cumulative_votes(stumps: Sequence[Stump]) -> dict[Split, np.ndarray]:
    """Return each distinct split's cumulative margin contribution, by round and side."""
    votes = defaultdict(lambda: np.zeros((len(stumps), 2)))
    for step, stump in enumerate(stumps):
        votes[stump.split][step:] += stump.votes
    return votes


def _split_side_sql(split: Split) -> str:
    feature, threshold = split
    return f"int(features[{feature}] > {literal(threshold)})"


def _double_array_sql(values: np.ndarray) -> str:
    """Build SQL for a flat array of doubles, encoded as a string so that it parses as one token."""
    return f"CAST(split('{','.join(map(repr, values.ravel().tolist()))}', ',') AS ARRAY<DOUBLE>)"


def _find_best_stump(counts: Counts) -> Stump | None:
    candidates = []
    for feature, weights_by_value in counts.items():
        weights = np.array(list(weights_by_value.values()))
        weights /= weights.sum()
        for split_index, threshold in enumerate(list(weights_by_value)[:-1], 1):
            sides = [
                weights[:split_index].sum(axis=0),
                weights[split_index:].sum(axis=0),
            ]
            labels = [
                int(pos_weight - neg_weight > _WEIGHT_TOLERANCE)
                for neg_weight, pos_weight in sides
            ]
            error = float(sum(side[1 - label] for side, label in zip(sides, labels)))
            impurity = sum(2 * side.prod() / (side.sum() or 1) for side in sides)
            candidates.append((impurity, Stump(feature, threshold, *labels, error)))
    min_impurity = min((impurity for impurity, _ in candidates), default=0)
    return next(
        (
            stump
            for impurity, stump in candidates
            if impurity <= min_impurity + _IMPURITY_TOLERANCE
        ),
        None,
    )
