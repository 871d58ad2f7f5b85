"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foldwright.functions.sql_text import quoted
from foldwright.session import rows_per_task, small_table_bytes
from foldwright.workspace import checkpoint

# A key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size in bytes. Supports numeric, string and binary columns, and arrays of numbers or numeric structs."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType):
            size_exprs.append(
                f"{8 * _count_numeric_fields(data_type.elementType)}L * coalesce(array_size({name}), 0)"
            )
    return expr(" + ".join(size_exprs))


def _count_numeric_fields(data_type: DataType) -> int:
    return (
        sum(_count_numeric_fields(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 1
    )


def measure_table_bytes(df: DataFrame) -> int:
    """Sum the row sizes from :func:`estimate_row_bytes` in one scan."""
    return df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key. ``small`` indicates whether its measured size allows a broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Checkpoint a DataFrame and measure its size."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> LookupTable:
        """Wrap a DataFrame that is already written or checkpointed and measure its size."""
        return cls(df, measure_table_bytes(df) <= small_table_bytes(df.sparkSession))

    def attach(
        self, df: DataFrame, join_keys: Sequence[str], salt_by: str
    ) -> DataFrame:
        """Left join the lookup table to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise.

        ``salt_by`` is a column that varies among rows with the same join key, such as an ID.
        """
        join_keys = list(join_keys)
        if self.small:
            return df.join(broadcast(self.table), join_keys, "left")
        salted_df, replicated_df = salt_hot_keys(
            df, self.table, join_keys, salt_by, rows_per_task(df.sparkSession)
        )
        return salted_df.join(replicated_df, [*join_keys, "_piece"], "left").drop(
            "_piece"
        )


def salt_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_piece`` salt column to both sides of a join, limiting each salted key to about ``rows_per_salt`` left rows.

    Each left row gets one salt value; each right row is replicated for every salt value of its key.
    """
    salt_counts_df = left_df.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("_pieces")
    )
    hot_keys_df = broadcast(
        checkpoint(
            salt_counts_df.filter("_pieces > 1")
            .orderBy(desc("_pieces"))
            .limit(_MAX_HOT_KEYS)
        )
    )
    num_salts = coalesce("_pieces", lit(1))
    salted_df = left_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_piece", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_df = right_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_piece", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.drop("_pieces"), replicated_df.drop("_pieces")
