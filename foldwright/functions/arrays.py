"""Array column functions for images and scores. Flattened images are row-major; indices are zero-based."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    expr,
    get,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)


def has_null(values: Column) -> Column:
    """Return whether a numeric array is null or contains a null."""
    # Searching for an absent value returns null in exactly these cases and, unlike ``exists``, supports codegen.
    return array_contains(array_remove(values, 0), 0).isNull()


def is_complete(values: Column, length: int) -> Column:
    """Return whether a numeric array has exactly ``length`` elements, all non-null. Never returns null."""
    return array_size(values).eqNullSafe(length) & ~has_null(values)


def count_non_null(values: Column) -> Column:
    """Count the non-null elements, returning 0 for a null array."""
    return coalesce(array_size(array_compact(values)), lit(0))


def rescale(values: Column, divisor: float) -> Column:
    """Divide every element by a constant."""
    return transform(values, lambda x: x / float(divisor))


def array_mean(values: Column) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), array_size(values)
    )


def argmax(scores: Column) -> Column:
    """Return the index of the highest score, choosing the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def reshape(pixels: Column, height: int, width: int) -> Column:
    """Reshape a flattened image into an array of rows; the inverse of ``flatten``.

    Pass a materialized column, because it is evaluated once per image row.
    """
    return transform(
        sequence(lit(0), lit(height - 1)),
        lambda row: F.slice(pixels, row * width + 1, width),
    )


def with_mean_channel(first_band: Column, second_band: Column) -> Column:
    """Combine two bands into an array of three-channel pixels, using their mean as the third channel."""
    return zip_with(
        first_band,
        second_band,
        lambda a, b: array(a, b, ((a.cast("double") + b) / 2).cast("float")),
    )


def crop(
    pixels: Column, width: int, rows: Sequence[int], columns: Sequence[int]
) -> Column:
    """Select the given rows and columns of a flattened image, in row-major order."""
    indices = ", ".join(str(row * width + column) for row in rows for column in columns)
    return transform(expr(f"array({indices})"), lambda index: get(pixels, index))


def apply_mask(values: Column, mask: Column) -> Column:
    """Select the non-null values where a Boolean mask is true, preserving order."""
    return array_compact(zip_with(values, mask, lambda value, keep: when(keep, value)))
