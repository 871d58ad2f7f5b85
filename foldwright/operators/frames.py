"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.sql_text import alias_expressions, array_of, literal, quoted
from foldwright.workspace import file_size

_MIN_BYTES_PER_CORE = 2 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets, adding a ``split`` column to identify them."""
    return tagged_union("split", {"train": train_df, "test": test_df})


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split`` column."""
    return df.where(col("split") == split).drop("split")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, evaluated against the original values in a single projection."""
    return df.selectExpr(
        *alias_expressions(
            {**{name: quoted(name) for name in df.columns}, **expressions}
        )
    )


def columns_to_array(columns: Iterable[str], element_type: str = "double") -> Column:
    """Combine columns into a single array column."""
    return expr(array_of(map(quoted, columns), element_type))


def name_at(names: Iterable[str], position: str | Column) -> Column:
    """Look up a name by position, so aggregations can group by the cheaper integer and add the name afterwards."""
    return get(expr(array_of(map(literal, names), "string")), position)


def to_long_form(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    dtype: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``position`` and ``value`` pairs, retaining ``id_columns`` on each row.

    Aggregating the result takes one scan and a constant-size query plan, regardless of the number of columns.
    """
    return _explode_precomputed(
        df.select(*id_columns, columns_to_array(columns, dtype).alias("_values"))
    )


def group_by_column(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Unpivot and group by ``position``. An all-null row is appended so every group exists even for empty input."""
    null_row_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(double(NULL), {len(columns)})"
    )
    return _explode_precomputed(
        df.select(columns_to_array(columns).alias("_values")).union(null_row_df)
    ).groupBy("position")


def _explode_precomputed(df: DataFrame) -> DataFrame:
    """Explode ``_values``, which is precomputed because Spark compiles wide projections but interprets wide generators.

    The arrays are never empty; ``posexplode_outer`` only stops Spark from evaluating them again for an emptiness check.
    """
    return df.selectExpr("*", "posexplode_outer(_values) AS (position, value)").drop(
        "_values"
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, such as fitted parameters. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = 100_000
) -> list[Row]:
    """Collect a small DataFrame, such as a vocabulary. Raise ``ValueError`` rather than truncate above ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input files are too small for Spark to split."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        2 * len(files) > num_cores
        or sum(file_size(spark, path) for path in files)
        > num_cores * _MIN_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, partition_key)
