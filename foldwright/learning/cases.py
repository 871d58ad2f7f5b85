"""Training data aggregated into weighted cases, and the train/score splits defined over them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from foldwright.functions.arrays import has_null
from foldwright.operators.frames import columns_to_array
from foldwright.operators.joins import LookupTable
from foldwright.workspace import checkpoint

UNLABELLED = -1


@dataclass(frozen=True)
class FitSpec:
    """The ``part`` values that one fit trains on and scores."""

    train: Collection[int]
    score: Collection[int] = ()


def build_fold_fits(
    num_folds: int, extra_score_parts: Collection[int] = ()
) -> list[FitSpec]:
    """Build one fit per fold that trains on the other folds and scores the held-out fold and ``extra_score_parts``."""
    return [
        FitSpec(
            [other for other in range(num_folds) if other != fold],
            [fold, *extra_score_parts],
        )
        for fold in range(num_folds)
    ]


@dataclass(frozen=True)
class Cases:
    """Rows deduplicated by features, part (such as a fold) and label.

    ``table`` has the columns case, features, part, label and ``weight``, the source row count of each case. With
    encoded or binned features it grows far more slowly than the source data, and every fit uses it instead of the rows.
    Labels are zero-based. Unlabelled rows have both label and part set to ``UNLABELLED``.
    """

    rows: DataFrame
    table: DataFrame
    key: str
    names: Sequence[str]
    classes: int
    count: int
    labelled: int
    incomplete: int
    pooled: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        feature_names: Sequence[str],
        label: str | Column,
        part: Column | None = None,
        features: Column | None = None,
        num_classes: int = 2,
        pooled: bool = True,
    ) -> Cases:
        """Build cases from the ``feature_names`` columns, or from the ``features`` array column if given.

        ``key`` must be unique within a part. Pass ``pooled=False`` to avoid the shuffle when duplicates are rare.
        """
        label = (col(label) if isinstance(label, str) else label).cast("int")
        rows_df = df.withColumns(
            {
                "features": (
                    columns_to_array(feature_names) if features is None else features
                ),
                "part": when(label.isNull(), UNLABELLED)
                .otherwise(0 if part is None else part)
                .cast("int"),
                "label": coalesce(label, lit(UNLABELLED)),
            }
        )
        if pooled:
            grouped = rows_df.groupBy("features", "part", "label")
            cases_df = grouped.agg(
                F.min(key).alias("case"), F.count("*").alias("weight")
            )
        else:
            cases_df = rows_df.selectExpr(
                "features", "part", "label", f"{key} AS case", "1L AS weight"
            )
        cases_df = checkpoint(cases_df)
        num_cases, num_labelled, num_valid, num_incomplete = cases_df.select(
            F.count("*"),
            count_if(col("part") != UNLABELLED),
            count_if(col("label").between(0, num_classes - 1)),
            count_if(has_null(col("features"))),
        ).first()
        if num_valid != num_labelled:
            raise ValueError(
                f"labels must be null or from 0 to {num_classes - 1}, and labelled rows need a part"
            )
        return cls(
            rows_df,
            cases_df,
            key,
            list(feature_names),
            num_classes,
            num_cases,
            num_labelled,
            num_incomplete,
            pooled,
        )

    def check_complete(self) -> None:
        """Raise if any feature is null."""
        if self.incomplete:
            raise ValueError(
                f"{self.incomplete} cases have null features, which only tree learners accept"
            )

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Join ``results_df``, which has one row per ``case`` and ``part``, back to the source rows."""
        if not self.pooled:
            return self.rows.join(
                results_df.withColumnRenamed("case", self.key),
                [self.key, "part"],
                "left",
            )
        lookup = LookupTable.of(
            self.table.join(results_df, ["case", "part"]).drop("case", "weight")
        )
        return lookup.attach(self.rows, ["features", "part", "label"], self.key)

    def scored_by(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Return one row per case and ``fit`` that scores it."""
        fit_indices = [
            when(col("part").isin(list(fit.score)), index)
            for index, fit in enumerate(fits)
        ]
        return self.table.withColumn("fit", explode(array_compact(array(*fit_indices))))
