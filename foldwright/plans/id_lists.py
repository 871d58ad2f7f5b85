"""Split tables by stored id lists, such as a holdout set or a list of deletion requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwright.functions.sql_text import quoted
from foldwright.operators.frames import tagged_union
from foldwright.operators.id_lists import split_by_ids
from foldwright.sources.outputs import Outputs
from foldwright.workspace import run_concurrently

__all__ = ["id_list_split", "split_by_id_list"]


def split_by_id_list(
    spark: SparkSession,
    table: DataFrame | str,
    id_column: str,
    ids: DataFrame | str,
    output: str | None = None,
) -> DataFrame:
    """Write rows whose id is in the single-column ``ids`` table to ``kept``, and all other rows to ``dropped``.

    Both inputs may be Parquet paths. Returns each ``row_id`` with a ``kept`` flag, after validating that the
    output row counts add up to the input row count.
    """
    table, ids = (
        spark.read.parquet(data) if isinstance(data, str) else data
        for data in (table, ids)
    )
    split = split_by_ids(table, id_column, ids)
    written_tables = Outputs(spark, output).tables(
        kept=split.kept, dropped=split.dropped
    )
    ids_by_table = {
        name: df.select(col(quoted(id_column)).alias("row_id"))
        for name, df in written_tables.items()
    }
    flags_df = tagged_union("side", ids_by_table).selectExpr(
        "row_id", "side = 'kept' AS kept"
    )
    if (output_count := flags_df.count()) != split.rows:
        raise RuntimeError(
            f"{output_count} rows were kept or dropped, but the table had {split.rows}; did it change?"
        )
    return flags_df


def id_list_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split orders by whether they have a returned item, and customers by whether they appear in the event log.

    Writes ``kept`` and ``dropped`` tables under the ``orders`` and ``customer`` directories.
    """
    paths = [
        f"{source}/{name}.parquet"
        for name in ("orders", "lineitem", "customer", "events")
    ]
    orders, items, customers, events = run_concurrently(
        spark, *[partial(spark.read.parquet, path) for path in paths]
    )
    split_args = {
        "orders": (
            orders,
            "o_orderkey",
            items.filter(col("l_returnflag") == "R").select("l_orderkey"),
        ),
        "customer": (customers, "c_custkey", events.select("user_id")),
    }
    outputs = Outputs(spark, output)
    split_jobs = [
        partial(split_by_id_list, spark, *args, outputs.claim(name))
        for name, args in split_args.items()
    ]
    flags_df = tagged_union(
        "table_name", dict(zip(split_args, run_concurrently(spark, *split_jobs)))
    )
    return flags_df.withColumn("row_id", col("row_id").cast("bigint"))
