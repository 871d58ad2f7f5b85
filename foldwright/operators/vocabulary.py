"""Sparse one-hot encoding for columns of any cardinality. The vocabulary is joined, never collected to the driver."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from foldwright.functions.sql_text import quoted
from foldwright.operators.joins import LookupTable, estimate_row_bytes
from foldwright.operators.ordering import with_row_numbers
from foldwright.operators.summaries import value_counts
from foldwright.session import small_table_bytes
from foldwright.workspace import checkpoint


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of each field's distinct values, as strings, with their count ``n`` and one-hot ``index``.

    ``fields`` maps each field to its index range, ordered by descending frequency. Values are matched exactly,
    the empty string is a valid value, and null or unseen values set no indicator.
    """

    table: DataFrame
    fields: Mapping[str, range]
    small_fields: Collection[str]

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str]) -> Vocabulary:
        counts = value_counts(df, fields, dtype="string").filter("value IS NOT NULL")
        counts = checkpoint(counts.withColumnRenamed("column_name", "field"))
        table, _ = with_row_numbers(counts, ["field", desc("n"), "value"], "index")
        stats = (
            table.groupBy("field")
            .agg(F.min("index"), F.max("index") + 1, F.sum(estimate_row_bytes(table)))
            .collect()
        )
        ranges = dict.fromkeys(sorted(fields), range(0)) | {
            field: range(start, end) for field, start, end, _ in stats
        }
        large_fields = {
            field
            for field, *_, size_bytes in stats
            if size_bytes > small_table_bytes(df.sparkSession)
        }
        return cls(table, ranges, set(fields) - large_fields)

    @property
    def width(self) -> int:
        return sum(map(len, self.fields.values()))

    def transform(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add an ``indices`` column with each row's active one-hot indices in ascending order."""
        return self.look_up(df, row_key, self.table, "index", "indices")

    def look_up(
        self,
        df: DataFrame,
        row_key: str,
        lookup_df: DataFrame,
        value_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add an array with the ``value_col`` of each active indicator, from a table keyed like the vocabulary.

        Only high-cardinality fields need a shuffle join, in which skewed keys are spread across tasks.
        """
        entry_cols = [f"_entry_{i}" for i in range(len(self.fields))]
        for field, entry_col in zip(self.fields, entry_cols):
            field_df = lookup_df.filter(col("field") == field)
            field_df = field_df.selectExpr(
                "value AS _value",
                "true AS _known",
                f"{quoted(value_col)} AS {entry_col}",
            )
            # Give nulls a join key that never matches, so that they can also be spread across tasks.
            value = col(quoted(field)).cast("string")
            keyed_df = df.withColumns(
                {"_value": coalesce(value, lit("")), "_known": value.isNotNull()}
            )
            df = LookupTable(field_df, field in self.small_fields).attach(
                keyed_df, ["_value", "_known"], row_key
            )
        return df.withColumn(output_col, array_compact(array(*entry_cols))).drop(
            "_value", "_known", *entry_cols
        )

    def ml_vector(self, indices: str = "indices") -> Column:
        """Convert the indices to a sparse vector for ``pyspark.ml`` estimators, which hold all weights on the driver."""
        entries = col(indices).alias("indices"), array_repeat(
            lit(1.0), size(indices)
        ).alias("values")
        vector_struct = struct(
            lit(0).alias("type"), lit(self.width).alias("size"), *entries
        )
        # No built-in function creates a sparse vector, but from_json can parse one from its underlying struct.
        vector_json = to_json(struct(vector_struct.alias("vector")))
        return from_json(
            vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
        )["vector"]
