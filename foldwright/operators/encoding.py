"""Categorical feature encoders: one-hot, ordinal and smoothed target encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_from_arrays,
    size,
    split,
    try_element_at,
)

from foldwright.functions.sql_text import array_of, literal, quoted
from foldwright.operators.frames import (
    collect_small,
    create_local_table,
    with_expressions,
)
from foldwright.operators.joins import LookupTable
from foldwright.operators.ordering import running_totals
from foldwright.operators.summaries import value_counts
from foldwright.workspace import checkpoint


@dataclass(frozen=True)
class OneHotEncoding:
    """A vocabulary of (column, level) pairs, each of which becomes a 0/1 feature.

    Null and unseen levels are encoded as all zeros. For high-cardinality columns use the sparse
    ``vocabulary.Vocabulary`` or :class:`TargetEncoding`.
    """

    entries: Sequence[tuple[str, int | str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], dtype: str, drop_first: bool = False
    ) -> OneHotEncoding:
        """Collect each column's levels in ascending order, optionally dropping the first."""
        rows = collect_small(
            value_counts(df, columns, dtype=dtype).filter("value IS NOT NULL"),
            "indicators",
        )
        levels = {
            name: sorted(row.value for row in rows if row.column_name == name)
            for name in columns
        }
        return cls(
            [
                (name, level)
                for name in columns
                for level in levels[name][int(drop_first) :]
            ]
        )

    @property
    def names(self) -> list[str]:
        """Output names, ``<column>_<level>``. Spark ignores case, so case-insensitive duplicates are numbered."""
        names, seen = [], set()
        for column, level in self.entries:
            name, suffix = f"{column}_{level}", 1
            while name.casefold() in seen:
                suffix += 1
                name = f"{column}_{level}__{suffix}"
            seen.add(name.casefold())
            names.append(name)
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column per indicator."""
        indicator_exprs = [
            f"int({quoted(column)} <=> {literal(level)})"
            for column, level in self.entries
        ]
        return with_expressions(df, dict(zip(self.names, indicator_exprs)))

    def active(self) -> Column:
        """Return the sparse representation: the indices of a row's nonzero indicators, in ascending order.

        Each column's levels are packed into one literal, so the query plan does not grow with cardinality.
        """
        indices_by_column: dict[str, dict[str, int]] = {}
        for index, (column, level) in enumerate(self.entries):
            indices_by_column.setdefault(column, {})[str(level)] = index
        active_indices = [
            try_element_at(
                _literal_map(index_by_level), F.hex(col(quoted(column)).cast("string"))
            )
            for column, index_by_level in indices_by_column.items()
        ]
        return array_compact(array(*active_indices).cast("array<int>"))

    def vector(self) -> Column:
        """Return all indicators as a dense array of zeros and ones."""

        def pad_with_zeros(length: Column, acc: Column) -> Column:
            return concat(acc, array_repeat(lit(0.0), length - size(acc)))

        return aggregate(
            self.active(),
            array().cast("array<double>"),
            lambda acc, index: array_append(pad_with_zeros(index, acc), 1.0),
            lambda acc: pad_with_zeros(lit(len(self.entries)), acc),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        named_entries = zip(self.entries, self.names)
        records = [
            (index, column, str(level), name)
            for index, ((column, level), name) in enumerate(named_entries)
        ]
        return create_local_table(
            spark, records, "number int, column_name string, level string, name string"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> OneHotEncoding:
        """Load an encoding of string columns from the output of :meth:`to_table`."""
        return cls([(row.column_name, row.level) for row in sorted(table.collect())])


def _literal_map(indices: Mapping[str, int]) -> Column:
    """Build a literal map column from hex-encoded keys to their indices."""
    keys = split(lit(",".join(key.encode().hex().upper() for key in indices)), ",")
    return map_from_arrays(
        keys, split(lit(",".join(map(str, indices.values()))), ",").cast("array<int>")
    )


def _join_level_codes(
    df: DataFrame, levels: LookupTable, output_cols: Mapping[str, str], row_key: str
) -> DataFrame:
    """Join each input column to a (column_name, value, code) lookup table, adding ``code`` as its output column."""
    for column, name in output_cols.items():
        column_codes = levels.table.filter(col("column_name") == column)
        column_codes = column_codes.select(
            col("value").alias(column), col("code").alias(name)
        )
        lookup = (
            LookupTable(column_codes, small=True)
            if levels.small
            else LookupTable.of_stored(column_codes)
        )
        df = lookup.attach(df, [column], row_key)
    return df


@dataclass(frozen=True)
class OrdinalEncoding:
    """Encodes each string as its index in the column's sorted distinct values. Null and unseen strings map to null."""

    levels: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OrdinalEncoding:
        levels = value_counts(df, columns, dtype="string").filter("value IS NOT NULL")
        indexed = running_totals(levels, ["column_name"], ["value"], {"levels": lit(1)})
        return cls(
            LookupTable.of(
                indexed.selectExpr("column_name", "value", "int(levels_before) AS code")
            )
        )

    def transform(
        self, df: DataFrame, output_cols: Mapping[str, str], row_key: str
    ) -> DataFrame:
        """Add each input column's ordinal code under its name in ``output_cols``."""
        return _join_level_codes(df, self.levels, output_cols, row_key)


def ordinal_encode(
    df: DataFrame, output_cols: Mapping[str, str], row_key: str
) -> DataFrame:
    """Fit an :class:`OrdinalEncoding` and apply it to the same DataFrame."""
    return OrdinalEncoding.fit(df, list(output_cols)).transform(
        df, output_cols, row_key
    )


@dataclass(frozen=True)
class Smoothing:
    """Controls how a level's positive rate is weighted against the prior (Micci-Barreca, 2001).

    The weight is a logistic function of the level's row count, equal to 0.5 at ``midpoint`` and with scale ``width``.
    """

    midpoint: float = 1.0
    width: float = 1.0

    def blend(self, row_count: str, positives: str, prior: float | None) -> str:
        weight = f"(1 / (1 + exp(({literal(self.midpoint)} - {row_count}) / {literal(self.width)})))"
        blended = f"{literal(prior)} * (1 - {weight}) + try_divide({positives}, {row_count}) * {weight}"
        return f"coalesce({blended}, {literal(prior)})"


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes integer levels as smoothed positive rates. Null and unseen levels get the prior (the overall rate)."""

    levels: LookupTable
    prior: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], label_col: str, smoothing: Smoothing
    ) -> TargetEncoding:
        counts = checkpoint(
            value_counts(df, columns, dtype="bigint", positives=label_col)
        )
        prior = counts.selectExpr("try_divide(sum(positives), sum(n))").first()[0]
        codes = counts.selectExpr(
            "column_name",
            "value",
            f"{smoothing.blend('n', 'positives', prior)} AS code",
        )
        return cls(LookupTable.of_stored(codes), prior)

    def transform(
        self, df: DataFrame, output_cols: Mapping[str, str], row_key: str
    ) -> DataFrame:
        """Add each input column's encoded value under its name in ``output_cols``."""
        encoded = _join_level_codes(df, self.levels, output_cols, row_key)
        return encoded.withColumns(
            {name: coalesce(name, lit(self.prior)) for name in output_cols.values()}
        )

    def to_table(self) -> DataFrame:
        return self.levels.table.withColumn("prior", lit(self.prior).cast("double"))

    @classmethod
    def from_table(cls, table: DataFrame) -> TargetEncoding:
        return cls(
            LookupTable.of_stored(table.drop("prior")),
            table.select(F.max("prior")).first()[0],
        )


@dataclass(frozen=True)
class OutOfFoldTargetEncoding:
    """One target encoding and prior per fold, each fitted on the other folds only.

    All folds are computed in one aggregation: a level's out-of-fold counts are the sums of its counts in other folds.
    """

    levels: LookupTable
    priors: Sequence[float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        fold_col: str,
        num_folds: int,
        smoothing: Smoothing,
    ) -> OutOfFoldTargetEncoding:
        counts = checkpoint(
            value_counts(df, columns, [fold_col], dtype="bigint", positives=label_col)
        )
        oof_sums = [
            [
                f"sum(IF({quoted(fold_col)} = {fold}, 0, {count_col}))"
                for count_col in ("n", "positives")
            ]
            for fold in range(num_folds)
        ]
        priors = list(
            counts.selectExpr(
                *[f"try_divide({positives}, {n})" for n, positives in oof_sums]
            ).first()
        )
        codes = array_of(
            smoothing.blend(*sums, prior) for sums, prior in zip(oof_sums, priors)
        )
        return cls(
            LookupTable.of(
                counts.groupBy("column_name", "value").agg(expr(codes).alias("code"))
            ),
            priors,
        )

    def transform(
        self, df: DataFrame, output_cols: Mapping[str, str], row_key: str
    ) -> DataFrame:
        """Add each input column's array of per-fold encoded values under its name in ``output_cols``."""
        priors = array_of(map(literal, self.priors))
        encoded = _join_level_codes(df, self.levels, output_cols, row_key)
        return with_expressions(
            encoded,
            {
                name: f"coalesce({quoted(name)}, {priors})"
                for name in output_cols.values()
            },
        )

    def to_table(self) -> DataFrame:
        """Return one row per fold, column and level, with its ``encoded`` value and the fold's ``prior``."""
        levels = self.levels.table.filter("value IS NOT NULL")
        by_fold = levels.selectExpr(
            "posexplode(code) AS (fold, encoded)", "column_name", "value AS level"
        )
        prior = f"{array_of(map(literal, self.priors))}[fold] AS prior"
        return by_fold.selectExpr("fold", "column_name", "level", "encoded", prior)
