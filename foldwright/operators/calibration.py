"""Platt scaling (Platt, 1999): convert margins to calibrated probabilities for many models at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, expr

from foldwright.functions.numeric import sigmoid, softplus
from foldwright.operators.frames import collect_small, create_local_table
from foldwright.workspace import checkpoint

_MAX_ITERATIONS = 200


def fit_sigmoids(
    df: DataFrame, by: Sequence[str], margin_col: str, label_col: str
) -> DataFrame:
    """Fit a sigmoid per group and return its ``positives``, ``negatives``, ``slope``, ``intercept`` and ``loss``.

    The loss is the mean cross-entropy against Platt's smoothed 0/1 targets. Unless a group has both labels and two
    distinct margins, there is no unique minimum and the fitted values are null. Each Newton iteration runs one
    aggregation over the per-margin label counts for all groups; only two parameters per group are collected.
    """
    counts = checkpoint(
        df.groupBy(*by, col(margin_col).alias("margin")).agg(
            count_if(col(label_col) == 1).alias("ones"),
            count_if(col(label_col) == 0).alias("zeros"),
        )
    )
    group_stats = counts.groupBy(*by).agg(
        F.sum("ones").alias("positives"),
        F.sum("zeros").alias("negatives"),
        avg("margin").alias("centre"),
        (F.max("margin") - F.min("margin")).alias("extent"),
    )
    groups = collect_small(group_stats, "models to calibrate")
    solvable = [
        group
        for group in groups
        if group.positives and group.negatives and group.extent
    ]
    fitted = dict(
        zip(
            solvable, _minimize_newton(counts, by, solvable, group_stats.schema.toDDL())
        )
    )
    schema = (
        group_stats.drop("centre", "extent").schema.toDDL()
        + ", slope double, intercept double, loss double"
    )
    records = [
        (*group[:-2], *fitted.get(group, (None, None, None))) for group in groups
    ]
    return create_local_table(df.sparkSession, records, schema)


def _minimize_newton(
    counts: DataFrame, by: Sequence[str], groups: Sequence, schema: str
) -> list[tuple[float, float, float]]:
    """Run Newton's method on centered and scaled margins, halving any step that increases the loss."""
    params = np.array(
        [
            [0.0, np.log((group.positives + 1) / (group.negatives + 1))]
            for group in groups
        ]
    )
    step = np.zeros_like(params)
    losses = np.full(len(groups), np.inf)
    unconverged = set(range(len(groups)))
    agg_exprs = _loss_and_derivatives()
    for _ in range(_MAX_ITERATIONS):
        if not unconverged:
            break
        candidates = [(*groups[i], i, *(params[i] + step[i])) for i in unconverged]
        candidates = create_local_table(
            counts.sparkSession, candidates, f"{schema}, number int, a double, b double"
        )
        for row in (
            counts.join(broadcast(candidates), list(by))
            .groupBy("number")
            .agg(*agg_exprs)
            .collect()
        ):
            if row.loss > losses[row.number] + 1e-12:
                step[row.number] /= 2
                continue
            params[row.number] += step[row.number]
            losses[row.number] = row.loss
            step[row.number] = -np.linalg.lstsq(
                [[row.aa, row.ab], [row.ab, row.bb]], [row.da, row.db]
            )[0]
            # Convergence is quadratic, so a step this small reaches the minimum without changing the loss.
            if np.abs(step[row.number]).max() < 1e-6:
                params[row.number] += step[row.number]
                unconverged.remove(row.number)
    if unconverged:
        raise ArithmeticError(f"{len(unconverged)} sigmoids did not converge")
    return [
        (a / group.extent, b - a * group.centre / group.extent, loss)
        for group, (a, b), loss in zip(groups, params, losses)
    ]


def _loss_and_derivatives() -> list:
    x = (col("margin") - col("centre")) / col("extent")
    z = col("a") * x + col("b")
    row_count = col("ones") + col("zeros")
    target_sum = expr(
        "ones * ((positives + 1) / (positives + 2)) + zeros / (negatives + 2)"
    )
    residual = row_count * sigmoid(z) - target_sum
    curvature = row_count * sigmoid(z) * sigmoid(-z)
    terms = {
        "loss": row_count * softplus(z) - target_sum * z,
        "da": residual * x,
        "db": residual,
        "aa": curvature * x * x,
        "ab": curvature * x,
        "bb": curvature,
    }
    return [
        (F.sum(term) / F.sum(row_count)).alias(name) for name, term in terms.items()
    ]
