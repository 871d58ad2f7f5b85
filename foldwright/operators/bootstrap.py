"""Bootstrap intervals for group means, as aggregates over random weights (Chamandy et al., 2012).

Drawing exactly n of a group's n values would need the group in one place. Instead each value is drawn a Poisson
number of times, independently of all others. Equal values are pooled first and share one draw, the resamples are
summed before the shuffle, and only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    percentile,
    sequence,
    try_divide,
    when,
)

from foldwright.functions.randomness import (
    approx_poisson,
    normal,
    random_sort_key,
    uniform,
    unit_poisson,
)
from foldwright.functions.sql_text import quoted
from foldwright.operators.joins import LookupTable
from foldwright.operators.summaries import value_counts
from foldwright.workspace import checkpoint

# Up to this many equal values get a draw each.
_SMALL_COUNT_THRESHOLD = 10
_DRAWS_PER_TASK = 200_000_000
# Values are summed as whole steps of their group's range, so the order of the rows cannot change any rounding.
# Resamples use the upper bits of a step in two limbs, whose sums fit in 64 bits for a trillion values per group.
_STEP_BITS, _LIMB_BITS = 62, 22


def bootstrap_mean_intervals(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    resamples: int = 1000,
    coverage: float = 0.95,
    seed: str = "bootstrap",
) -> DataFrame:
    """Per ``column_name`` and group: the count ``n``, the ``mean`` and its percentile interval from ``lo`` to ``hi``.

    Null and non-finite values are skipped, as are rows with a null key and the rare resamples that draw nothing.
    The result is the same to the last bit however the rows are ordered or partitioned.
    """
    keys = [f"key_{place}" for place in range(len(by))]
    values = frame.select(
        *[col(quoted(name)).alias(key) for name, key in zip(by, keys)],
        *map(quoted, columns),
    )
    counts = checkpoint(
        value_counts(values, columns, keys)
        .dropna()
        .filter("abs(value) < double('inf')")
    )
    figures = (
        F.sum("n").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    groups = counts.groupBy("column_name", *keys).agg(*figures)
    groups = LookupTable.of(groups.withColumn("group", monotonically_increasing_id()))

    share = coalesce(
        try_divide(col("value") - col("least"), col("most") - col("least")), lit(0.0)
    )
    draw = random_sort_key(seed, "column_name", *keys, "value").alias("draw")
    steps = groups.attach(counts, ["column_name", *keys], "value")
    steps = steps.select(
        "group", "n", draw, (share * float(2**_STEP_BITS)).cast("bigint").alias("step")
    )
    centre = (
        F.sum(col("step").cast("decimal(19, 0)") * col("n")).cast("double")
        / F.sum("n")
        / float(2**_STEP_BITS)
    )
    tasks = max(
        frame.sparkSession.sparkContext.defaultParallelism,
        counts.count() * resamples // _DRAWS_PER_TASK,
    )
    ends = percentile("share", [(1 - coverage) / 2, (1 + coverage) / 2]).alias("ends")
    intervals = (
        _resample_normalized_means(steps.repartition(tasks, "draw"), resamples, seed)
        .groupBy("group")
        .agg(ends)
    )

    shares = {"mean": "centre", "lo": "ends[0]", "hi": "ends[1]"}
    found = groups.table.join(
        steps.groupBy("group").agg(centre.alias("centre")), "group"
    ).join(intervals, "group")
    return found.selectExpr(
        "column_name",
        *[f"{key} AS {quoted(name)}" for name, key in zip(by, keys)],
        "size AS n",
        *[
            f"least(`least` + (most - `least`) * {share}, most) AS {name}"
            for name, share in shares.items()
        ],
    )


def _resample_normalized_means(
    steps: DataFrame, resamples: int, seed: str
) -> DataFrame:
    """The mean of every ``group`` in every resample, as a ``share`` of the way from its least to its greatest value."""
    few = col("n") <= _SMALL_COUNT_THRESHOLD
    copies = steps.withColumn(
        "copy", explode(sequence(lit(1), when(few, col("n")).otherwise(1)))
    ).selectExpr(
        *["group", "n", "xxhash64(draw, copy) AS draw"],
        f"shiftright(step, {_STEP_BITS - _LIMB_BITS}) AS high",
        f"shiftright(step, {_STEP_BITS - 2 * _LIMB_BITS}) % {2**_LIMB_BITS} AS low",
    )
    key = seed, "draw", "resample"
    drawn = copies.withColumn("resample", explode(sequence(lit(1), lit(resamples))))
    drawn = drawn.withColumn("luck", when(few, uniform(*key)).otherwise(normal(*key)))
    luck = col("luck")
    drawn = drawn.withColumn(
        "weight",
        when(few, unit_poisson(luck)).otherwise(approx_poisson(col("n"), luck)),
    )
    total = (
        f"(sum(weight * high) + sum(weight * low) / {2**_LIMB_BITS}) / {2**_LIMB_BITS}"
    )
    return drawn.groupBy("group", "resample").agg(
        expr(f"try_divide({total}, sum(weight)) AS share")
    )
