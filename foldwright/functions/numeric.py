"""Column functions for encoding, bucketing and numerically safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, when

PROBABILITY_FLOOR = 1e-7


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_flags_zero(flag_columns: Sequence[str]) -> Column:
    """Return 1 where all the flag columns are 0, and 0 otherwise."""
    return to_indicator(reduce(and_, [col(name) == 0 for name in flag_columns]))


def first_match(branches: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that falls back to ``default``. ``branches`` may be empty."""
    result = None
    for condition, value in branches:
        result = (
            when(condition, value) if result is None else result.when(condition, value)
        )
    return lit(default) if result is None else result.otherwise(default)


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index for ascending ``edges``. Buckets are right-closed; nulls stay null."""
    buckets = [(value <= edge, index) for index, edge in enumerate(edges)]
    return first_match([*buckets, (value.isNotNull(), len(edges))], None)


def recode(
    value: Column, codes: Mapping[object, Sequence[object]], default: object = None
) -> Column:
    """Replace listed values with their code. Pass the column itself as ``default`` to keep unmapped values."""
    return first_match(
        [(value.isin(*values), code) for code, values in codes.items()], default
    )


def log_or_zero(value: Column) -> Column:
    """Return the natural logarithm, or 0 for null, zero and negative values."""
    return when(value > 0, log(value)).otherwise(0.0)


def finite_or(value: Column, default: float | None = 0.0) -> Column:
    """Replace null, NaN and infinite values with ``default``."""
    return when(F.abs(value) < float("inf"), value).otherwise(default)


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-margin))


def softplus(margin: Column) -> Column:
    """Compute ln(1 + exp(margin)) without overflow."""
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def clipped(probability: Column) -> Column:
    """Clip a probability away from 0 and 1 to keep logarithms finite."""
    ceiling = 1.0 - PROBABILITY_FLOOR
    lower_clipped = when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR)
    return lower_clipped.when(probability > ceiling, ceiling).otherwise(probability)


def log_odds(probability: Column) -> Column:
    """Compute the logit (inverse sigmoid) of the clipped probability."""
    clipped_probability = clipped(probability)
    return log(clipped_probability / (1.0 - clipped_probability))
