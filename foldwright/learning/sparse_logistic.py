"""Logistic regression on sparse one-hot features, for models too large to fit on one machine.

The intercept and each field's most frequent levels form the head of the model, a vector of bounded length. A field's
remaining levels form its tail, whose weights are stored in a column of the training table. Each row has one level per
field, so a tail's Hessian block is diagonal and can be eliminated level by level. A Newton step on the head and one
whole tail then takes a few aggregations, a small linear solve and a join. Multiple tails are updated round-robin, which
needs many more steps, so spare head capacity is filled with levels from every tail except the longest.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    split,
    struct,
    when,
)

from foldwright.functions.numeric import sigmoid
from foldwright.operators.frames import create_local_table, union_all
from foldwright.operators.joins import LookupTable
from foldwright.operators.vocabulary import Vocabulary
from foldwright.session import small_table_bytes
from foldwright.workspace import checkpoint

log = logging.getLogger(__name__)

_STEP_LENGTHS = 0.5 ** np.arange(12)
_BYTES_PER_MOVE = 16


@dataclass(frozen=True)
class SparseModel:
    """A fitted sparse logistic regression model.

    ``weights`` has the field, value and weight of every indicator. All weights are null unless the training data
    contained both classes.
    """

    vocabulary: Vocabulary
    weights: DataFrame
    intercept: float | None
    converged: bool
    steps: int

    def transform(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add the ``active`` indicator count and the ``probability`` of label 1. ``df`` must have the field columns."""
        with_weights_df = self.vocabulary.look_up(
            df, row_key, self.weights.fillna({"weight": 0.0}), "weight", "_weights"
        )
        margin = aggregate(
            "_weights",
            lit(self.intercept).cast("double"),
            lambda acc, weight: acc + weight,
        )
        probability = when(lit(self.intercept is not None), sigmoid(margin))
        return with_weights_df.withColumns(
            {"active": F.size("_weights"), "probability": probability}
        ).drop("_weights")


@dataclass(frozen=True)
class SparseLogistic:
    """Minimises ``c`` times the summed log loss plus half the squared weights; the intercept is not penalised.

    The head holds each field's top ``head_levels`` levels, plus more while its Hessian fits the small-table threshold.
    Head size affects the convergence speed but not the optimum, which is unique.
    The fit has converged when no tail's step changes any row's log-odds by more than ``tolerance``.
    """

    c: float = 1.0
    head_levels: int = 200
    tolerance: float = 1e-8
    most_steps: int = 200

    def fit(
        self, df: DataFrame, fields: Sequence[str], label: str, row_key: str
    ) -> SparseModel:
        """Fit on the rows with a 0/1 label, one-hot encoding every field."""
        labelled_df = df.filter(col(label).isNotNull())
        vocabulary = Vocabulary.fit(labelled_df, fields)
        head_capacity = math.isqrt(
            max(0, small_table_bytes(df.sparkSession)) // np.dtype(float).itemsize
        )
        layout = _CoefficientLayout.of(vocabulary, self.head_levels, head_capacity)
        grouped = vocabulary.transform(labelled_df, row_key).groupBy("indices")
        cases_df = checkpoint(
            layout.arrange(
                grouped.agg(count("*").alias("n"), F.sum(label).alias("positives"))
            )
        )
        num_rows, num_positives = cases_df.select(
            F.sum("n"), F.sum("positives")
        ).first()
        if not num_rows or num_positives in (0, num_rows):
            null_weights_df = vocabulary.table.selectExpr(
                "field", "value", "double(NULL) AS weight"
            )
            return SparseModel(vocabulary, null_weights_df, None, False, 0)

        head = np.append(
            np.log(num_positives / (num_rows - num_positives)),
            np.zeros(len(layout.head)),
        )
        steps = num_converged = 0
        while num_converged < len(layout.tails) and steps < self.most_steps:
            cases_df, head, max_change = self._step(
                cases_df, head, layout, steps % len(layout.tails)
            )
            steps = steps + 1
            num_converged = num_converged + 1 if max_change <= self.tolerance else 0
        if not (converged := num_converged == len(layout.tails)):
            log.warning("a sparse logistic fit has not converged in %d steps", steps)
        weights_df = vocabulary.table.join(
            layout.weights(cases_df, head), "index"
        ).select("field", "value", "weight")
        return SparseModel(
            vocabulary, checkpoint(weights_df), float(head[0]), converged, steps
        )

    def _step(
        self,
        cases_df: DataFrame,
        head: np.ndarray,
        layout: _CoefficientLayout,
        tail: int,
    ) -> tuple:
        """Take a damped Newton step; return the updated cases and head, and the full step's maximum log-odds change."""
        level_col = f"level_{tail}"
        weight_col = f"weight_{tail}"
        ridge = np.append(0.0, np.full(len(head) - 1, 1 / self.c))
        margin = sum(
            (col(f"weight_{i}") for i in range(len(layout.tails))),
            _sum_head_entries(head),
        )
        probability = sigmoid(col("margin"))
        derivatives_df = cases_df.withColumn("margin", margin).withColumns(
            {
                "slope": col("n") * probability - col("positives"),
                "curve": col("n") * probability * (1 - probability),
            }
        )
        levels_df = checkpoint(
            _compute_tail_derivatives(derivatives_df, level_col, weight_col, 1 / self.c)
        )
        gradient, hessian = _build_reduced_system(derivatives_df, levels_df, len(head))
        direction = -np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * head)

        direction_lit = _vector_literal(direction)
        adjusted_gradient = aggregate(
            "ties",
            col("slope"),
            lambda acc, term: acc + term["x"] * direction_lit[term["column"]],
        )
        updates_df = levels_df.select(
            level_col, "weight", (-adjusted_gradient / col("curve")).alias("move")
        )
        is_small = len(layout.tails[tail]) * _BYTES_PER_MOVE <= small_table_bytes(
            cases_df.sparkSession
        )
        case_updates_df = (
            LookupTable(updates_df.drop("weight"), is_small)
            .attach(derivatives_df, [level_col], "case")
            .fillna({"move": 0.0})
        )
        case_updates_df = checkpoint(
            case_updates_df.withColumn(
                "change", _sum_head_entries(direction) + col("move")
            ).drop("slope", "curve")
        )

        objectives, max_change = _evaluate_step_lengths(
            case_updates_df, updates_df, 1 / self.c
        )
        objectives += np.square(head + _STEP_LENGTHS[:, None] * direction) @ ridge / 2
        step_length = _STEP_LENGTHS[
            np.argmax(objectives <= objectives.min() * (1 + 1e-12))
        ]
        cases_df = case_updates_df.withColumn(
            weight_col, col(weight_col) + float(step_length) * col("move")
        ).select(*cases_df.columns)
        return cases_df, head + step_length * direction, max_change


class _CoefficientLayout(NamedTuple):
    """Vocabulary indices in the ``head`` and each of the ``tails``. Head columns start at 1; 0 is the intercept."""

    heads: Sequence[range]
    tails: Sequence[range]

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, head_levels: int, head_capacity: int
    ) -> _CoefficientLayout:
        """Build the layout, filling the head to ``head_capacity`` from all but the longest tail, shortest first."""
        fields = list(vocabulary.fields.values())
        sizes = [min(len(indices), head_levels) for indices in fields]
        for i in sorted(range(len(fields)), key=lambda i: len(fields[i]))[:-1]:
            sizes[i] = min(
                len(fields[i]), sizes[i] + max(0, head_capacity - sum(sizes))
            )
        tails = [
            indices[size:]
            for indices, size in zip(fields, sizes)
            if len(indices) > size
        ]
        return cls(
            [indices[:size] for indices, size in zip(fields, sizes)],
            tails or [range(0)],
        )

    @property
    def head(self) -> list[int]:
        return [index for indices in self.heads for index in indices]

    def arrange(self, cases_df: DataFrame) -> DataFrame:
        """Replace ``indices`` with the head ``columns``, plus a level (-1 if absent) and a weight per tail."""

        def build_index_expr(indices: range) -> str:
            return f"get(filter(indices, index -> index >= {indices.start} AND index < {indices.stop}), 0)"

        columns, offset = ["0"], 1
        for indices in self.heads:
            columns.append(
                f"int({build_index_expr(indices)} - {indices.start} + {offset})"
            )
            offset += len(indices)
        return cases_df.selectExpr(
            *[
                "xxhash64(indices) AS case",
                "n",
                "positives",
                f"array_compact(array({', '.join(columns)})) AS columns",
            ],
            *[
                f"coalesce({build_index_expr(indices)}, -1) AS level_{tail}"
                for tail, indices in enumerate(self.tails)
            ],
            *[f"0D AS weight_{tail}" for tail in range(len(self.tails))],
        )

    def weights(self, cases_df: DataFrame, head: np.ndarray) -> DataFrame:
        tail_dfs = [
            cases_df.selectExpr(f"level_{i} AS index", f"weight_{i} AS weight")
            for i in range(len(self.tails))
        ]
        head_df = create_local_table(
            cases_df.sparkSession,
            zip(self.head, head[1:].tolist()),
            "index bigint, weight double",
        )
        return (
            union_all(tail_dfs)
            .filter("index >= 0")
            .groupBy("index")
            .agg(F.max("weight").alias("weight"))
            .union(head_df)
        )


def _vector_literal(vector: np.ndarray) -> Column:
    """Encode a vector as a single literal, so that every step reuses the same generated code."""
    return split(lit(",".join(map(repr, vector.tolist()))), ",").cast("array<double>")


def _sum_head_entries(vector: np.ndarray) -> Column:
    """Sum the vector's entries at each case's head columns."""
    entries = _vector_literal(vector)
    return aggregate("columns", lit(0.0), lambda acc, column: acc + entries[column])


def _compute_tail_derivatives(
    derivatives_df: DataFrame, level_col: str, weight_col: str, penalty: float
) -> DataFrame:
    """Compute each level's gradient (``slope``), Hessian diagonal (``curve``) and head cross terms (``ties``)."""
    cells = (
        derivatives_df.filter(col(level_col) >= 0)
        .withColumn("column", explode("columns"))
        .groupBy(level_col, "column")
    )
    cells = cells.agg(
        F.max(weight_col).alias("weight"),
        F.sum("slope").alias("slope"),
        F.sum("curve").alias("x"),
    )
    return cells.groupBy(level_col).agg(
        F.max("weight").alias("weight"),
        (expr("max(IF(`column` = 0, slope, NULL))") + penalty * F.max("weight")).alias(
            "slope"
        ),
        (expr("max(IF(`column` = 0, x, NULL))") + penalty).alias("curve"),
        collect_list(struct("column", "x")).alias("ties"),
    )


def _build_reduced_system(
    derivatives_df: DataFrame, levels_df: DataFrame, head_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the head's gradient and Hessian after eliminating the tail (Schur complement).

    Each case adds a rank-one term and each tail level subtracts one.
    """
    patterns_df = derivatives_df.groupBy("columns").agg(
        F.sum("slope").alias("slope"), F.sum("curve").alias("curve")
    )
    case_terms_df = patterns_df.selectExpr(
        "transform(columns, c -> named_struct('column', c, 'x', 1D)) AS ties",
        "slope",
        "curve",
    )
    terms_df = case_terms_df.union(
        levels_df.selectExpr("ties", "-slope / curve", "-1 / curve")
    )
    pairs_df = (
        terms_df.withColumn("a", explode("ties"))
        .withColumn("b", explode("ties"))
        .filter("a.column <= b.column")
    )
    sums_df = pairs_df.groupBy("a.column", "b.column").agg(
        expr("sum(slope * a.x)"), expr("sum(curve * a.x * b.x)")
    )
    row, column, gradient_sums, hessian_sums = (
        values.to_numpy() for values in sums_df.toDF(*"abcd").toArrow().columns
    )
    gradient = np.zeros(head_size)
    hessian = np.zeros((head_size, head_size))
    gradient[row[row == column]] = gradient_sums[row == column]
    hessian[row, column] = hessian[column, row] = hessian_sums
    return gradient, hessian


def _evaluate_step_lengths(
    case_updates_df: DataFrame, updates_df: DataFrame, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the loss plus the current tail's penalty at each step length, and the maximum absolute margin change."""
    step_lengths = explode(_vector_literal(_STEP_LENGTHS))
    candidates_df = case_updates_df.withColumn("length", step_lengths).withColumn(
        "margin", expr("margin + length * change")
    )
    loss_expr = "n * (greatest(margin, 0D) + log1p(exp(-abs(margin)))) - positives * margin AS cost"
    penalties_df = updates_df.withColumn("length", step_lengths).select(
        "length", expr("pow(weight + length * move, 2)") * (penalty / 2), lit(0.0)
    )
    costs_df = candidates_df.selectExpr(
        "length", loss_expr, "abs(change) AS change"
    ).union(penalties_df)
    totals = sorted(
        costs_df.groupBy("length").agg(F.sum("cost"), F.max("change")).collect(),
        reverse=True,
    )
    return np.array([cost for _, cost, _ in totals]), totals[0][2]
