"""Missing-value imputers that are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, when

from foldwright.functions.numeric import finite_or
from foldwright.functions.randomness import random_integer
from foldwright.functions.sql_text import literal, quoted
from foldwright.operators.frames import create_local_table, with_expressions
from foldwright.operators.joins import LookupTable
from foldwright.operators.profiling import describe_categories
from foldwright.operators.summaries import describe
from foldwright.workspace import run_concurrently


def non_finite_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null, the only value that the operators treat as missing."""
    return df.withColumns(
        {name: finite_or(col(quoted(name)), None) for name in columns}
    )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], marker: int | None
) -> DataFrame:
    """Replace the missing-value sentinel ``marker`` with null."""
    if marker is None:
        return df
    return with_expressions(
        df, {name: f"nullif({quoted(name)}, {marker})" for name in columns}
    )


@dataclass(frozen=True)
class Imputer:
    """Replaces nulls and an optional missing-value sentinel with one fill value per column."""

    values: Mapping[str, float | int | str | None]
    marker: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        mean: Sequence[str] = (),
        median: Sequence[str] = (),
        mode: Sequence[str] = (),
        marker: int | None = None,
    ) -> Imputer:
        """Compute means, exact medians and modes (lowest value on ties). An all-missing column gets a null fill value."""
        observed_df = sentinel_to_null(df, [*mean, *median, *mode], marker)

        def compute_means() -> dict:
            return dict(
                zip(
                    mean,
                    observed_df.selectExpr(
                        *[f"avg({quoted(name)})" for name in mean]
                    ).first(),
                )
            )

        def compute_medians() -> dict:
            return dict(
                describe(observed_df, median).select("column_name", "q50").collect()
            )

        def compute_modes() -> dict:
            dtypes, modes = dict(df.dtypes), {}
            for dtype in {dtypes[name] for name in mode}:
                summary_df = describe_categories(
                    observed_df, [name for name in mode if dtypes[name] == dtype], dtype
                )
                modes.update(summary_df.select("column_name", "top_value").collect())
            return modes

        tasks = [
            task
            for task, columns in (
                (compute_means, mean),
                (compute_medians, median),
                (compute_modes, mode),
            )
            if columns
        ]
        results = run_concurrently(df.sparkSession, *tasks)
        return cls(
            {name: value for values in results for name, value in values.items()},
            marker,
        )

    def known(self) -> Imputer:
        """Return an imputer with only the non-null fill values, so the other columns keep their sentinel."""
        return Imputer(
            {name: value for name, value in self.values.items() if value is not None},
            self.marker,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({quoted(name)}, {literal(value)})"
            for name, value in self.values.items()
        }
        return with_expressions(
            sentinel_to_null(df, list(self.values), self.marker), fill_exprs
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fill values to a DataFrame, JSON-encoding them to preserve their types."""
        records = [
            (name, json.dumps(value), self.marker)
            for name, value in self.values.items()
        ]
        return create_local_table(
            spark, records, "column_name string, value string, marker bigint"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Imputer:
        rows = df.collect()
        return cls(
            {row.column_name: json.loads(row.value) for row in rows},
            rows[0].marker if rows else None,
        )


@dataclass(frozen=True)
class GroupImputer:
    """Replaces a column's nulls with a per-group fill value, falling back to an overall value."""

    column: str
    keys: Sequence[str]
    groups: LookupTable
    overall: float | None

    @classmethod
    def fit_mean(
        cls, df: DataFrame, column: str, group_keys: Sequence[str]
    ) -> GroupImputer:
        means_df = df.groupBy(*group_keys).agg(avg(column).alias("_fill"))
        group_lookup, overall_imputer = run_concurrently(
            df.sparkSession,
            lambda: LookupTable.of(means_df),
            lambda: Imputer.fit(df, [column]),
        )
        return cls(column, group_keys, group_lookup, overall_imputer.values[column])

    @classmethod
    def fit_median(
        cls, df: DataFrame, column: str, group_keys: Sequence[str]
    ) -> GroupImputer:
        group_lookup, overall_imputer = run_concurrently(
            df.sparkSession,
            lambda: LookupTable.of(
                describe(df, [column], group_keys).select(
                    *group_keys, col("q50").alias("_fill")
                )
            ),
            lambda: Imputer.fit(df, median=[column]),
        )
        return cls(column, group_keys, group_lookup, overall_imputer.values[column])

    def transform(self, df: DataFrame, id_column: str) -> DataFrame:
        """Impute the column and record each value's source in ``<column>_source``: 'observed', 'group' or 'overall'."""
        value = col(self.column)
        group_fill = col("_fill")
        source = (
            when(value.isNotNull(), "observed")
            .when(group_fill.isNotNull(), "group")
            .otherwise("overall")
        )
        output_columns = {
            self.column: coalesce(value, group_fill, lit(self.overall)),
            f"{self.column}_source": source,
        }
        return (
            self.groups.attach(df, self.keys, id_column)
            .withColumns(output_columns)
            .drop("_fill")
        )

    def to_table(self) -> DataFrame:
        """Return one row per group with its keys, its ``fill`` value and the ``overall`` fallback."""
        groups_df = self.groups.table.withColumnRenamed("_fill", "fill")
        return groups_df.withColumn("overall", lit(self.overall).cast("double"))

    @classmethod
    def from_table(cls, df: DataFrame, column: str) -> GroupImputer:
        group_lookup = LookupTable.of_stored(
            df.drop("overall").withColumnRenamed("fill", "_fill")
        )
        return cls(
            column,
            df.drop("fill", "overall").columns,
            group_lookup,
            df.select(F.max("overall")).first()[0],
        )


@dataclass(frozen=True)
class RandomImputer:
    """Truncates a column to integers and replaces nulls with uniform samples within one standard deviation of the mean."""

    column: str
    seed: str
    low: int | None
    high: int | None

    @classmethod
    def fit(cls, df: DataFrame, column: str, seed: str) -> RandomImputer:
        mean = avg(column)
        stddev = coalesce(stddev_samp(column), lit(0.0))
        return cls(
            column,
            seed,
            *df.select(
                (mean - stddev).cast("int"), (mean + stddev).cast("int")
            ).first(),
        )

    def transform(self, df: DataFrame, id_column: str) -> DataFrame:
        random_value = random_integer(
            lit(self.low).cast("int"), lit(self.high).cast("int"), self.seed, id_column
        ).cast("int")
        return df.withColumn(
            self.column, coalesce(col(self.column).cast("int"), random_value)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_table(
            spark, [astuple(self)], "column_name string, seed string, low int, high int"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> RandomImputer:
        return cls(*df.first())


def impute_random(df: DataFrame, column: str, id_column: str, seed: str) -> DataFrame:
    """Fit a :class:`RandomImputer` and apply it to the same DataFrame."""
    return RandomImputer.fit(df, column, seed).transform(df, id_column)
