"""Profiles of whole tables. The number of scans never depends on the number of columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from foldwright.functions.sql_text import array_of, literal, quoted
from foldwright.operators.frames import (
    group_by_column,
    collect_small,
    create_local_table,
    name_at,
)
from foldwright.operators.ordering import running_totals
from foldwright.operators.summaries import QUARTILES, value_counts, pad_column_counts
from foldwright.workspace import checkpoint


def get_type_category(data_type: DataType) -> str:
    """'integer', 'float' or 'text'."""
    if isinstance(data_type, IntegralType):
        return "integer"
    return "float" if isinstance(data_type, FractionalType) else "text"


def missing_profile(frame: DataFrame, marker: int | None = None) -> DataFrame:
    """Filled and missing counts per column, ranked. A value is missing if it is null, or the marker if given."""
    gaps = array_of(
        (f"count_if({quoted(name)} <=> {literal(marker)})" for name in frame.columns),
        "bigint",
    )
    totals = frame.selectExpr("count(*) AS n", f"{gaps} AS gaps")
    missing = col("missing")
    return totals.select("*", posexplode("gaps").alias("position", "missing")).select(
        name_at(frame.columns, "position").alias("column_name"),
        name_at(
            [get_type_category(field.dataType) for field in frame.schema], "position"
        ).alias("kind"),
        "n",
        (col("n") - missing).alias("filled"),
        missing,
        try_divide(100.0 * missing, "n").alias("missing_percent"),
        (size(F.filter("gaps", lambda other: other > missing)) + 1).alias(
            "missing_rank"
        ),
    )


def null_patterns(frame: DataFrame) -> DataFrame:
    """Which columns are null together: each occurring ``pattern`` of names with its count and share."""
    names = array_of(
        (
            f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)"
            for name in frame.columns
        ),
        "string",
    )
    counts = frame.groupBy(array_compact(expr(names)).alias("names")).agg(
        count("*").alias("n")
    )
    return counts.select(
        array_join("names", ",").alias("pattern"),
        size("names").alias("missing_columns"),
        "n",
        (col("n") / frame.select(count("*")).scalar()).alias("share"),
    )


def ranked_value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every non-null value as text with its count, share and ``place``, by descending count and then by value."""
    counts = value_counts(frame, columns, dtype="string").filter("value IS NOT NULL")
    ranked = running_totals(
        counts, ["column_name"], [desc("n"), "value"], {"n": col("n"), "levels": lit(1)}
    )
    return ranked.selectExpr(
        "column_name",
        "value",
        "n",
        "n / n_total AS share",
        "levels_before + 1 AS place",
    )


def describe_categories(
    frame: DataFrame, columns: Sequence[str], dtype: str = "string"
) -> DataFrame:
    """Per column: n, exact ``distinct_values``, and the most frequent value (the lowest on ties) with its count."""
    counts = pad_column_counts(value_counts(frame, columns, dtype=dtype), columns)
    present = col("value").isNotNull()
    top = F.min(when(present, struct((-col("n")).alias("rarity"), "value")))
    return counts.groupBy("column_name").agg(
        F.sum(when(present, col("n")).otherwise(0)).alias("n"),
        count("value").alias("distinct_values"),
        top["value"].alias("top_value"),
        (-top["rarity"]).alias("top_count"),
    )


def distinct_counts(frame: DataFrame) -> DataFrame:
    """The exact number of ``distinct_values`` per column, nulls aside, for columns of any mix of types."""
    slots = {"integer": "bigint", "float": "double", "text": "string"}
    kinds = {field.name: get_type_category(field.dataType) for field in frame.schema}
    by_kind = [
        f"{array_of((quoted(name) if kinds[name] == kind else 'NULL' for name in kinds), dtype)} AS {kind}_values"
        for kind, dtype in slots.items()
        if kind in kinds.values()
    ]
    packed = frame.selectExpr(*by_kind)
    cells = packed.select(
        "*", explode(sequence(lit(0), lit(len(kinds) - 1))).alias("position")
    )
    cells = cells.select(
        "position", *[get(name, "position").alias(name) for name in packed.columns]
    )
    counts = (
        cells.distinct()
        .dropna("all", subset=packed.columns)
        .groupBy("position")
        .agg(count("*").alias("n"))
    )
    named = pad_column_counts(
        counts.select(name_at(kinds, "position").alias("column_name"), "n"), list(kinds)
    )
    return named.groupBy("column_name").agg(F.sum("n").alias("distinct_values"))


def approximate_profile(
    frame: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Exact n, minimum and maximum with sketched quartiles and distinct counts: one scan, fixed-size state."""
    value = col("value")
    quartiles = percentile_approx(
        value, list(QUARTILES.values()), round(1 / rank_error)
    )
    distinct = hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)
    )
    figures = group_by_column(frame, columns).agg(
        count(value).alias("n"),
        F.min(value).alias("minimum"),
        *[get(quartiles, place).alias(name) for place, name in enumerate(QUARTILES)],
        F.max(value).alias("maximum"),
        distinct.alias("distinct_estimate"),
    )
    return figures.select(
        name_at(columns, "position").alias("column_name"), *figures.columns[1:]
    )


def level_rates(
    frame: DataFrame, columns: Sequence[str], label: str, dtype: str = "string"
) -> DataFrame:
    """Per column and non-null ``level``: n, ``positives`` of a 0/1 label, their ``rate`` and its ``place``."""
    counts = value_counts(frame, columns, dtype=dtype, positives=label).filter(
        "value IS NOT NULL"
    )
    rates = counts.selectExpr(
        "column_name", "value AS level", "n", "positives", "positives / n AS rate"
    )
    ranked = running_totals(
        rates, ["column_name"], [desc("rate"), "level"], {"levels": lit(1)}
    )
    return ranked.selectExpr(*rates.columns, "levels_before + 1 AS place")


def crosstab(
    frame: DataFrame, rows: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """A zero-filled contingency table in long form, with 'All' margins; ``kind`` tells cells and margins apart.

    Rows with a null key are left out. As for a pivot, there must be few column headings.
    """
    keys = [*rows, *columns]
    counts = frame.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("n"))
    counts = checkpoint(counts.select(*[col(key).cast("string") for key in keys], "n"))
    headings = collect_small(
        counts.select(*columns).distinct(), "column headings", 10_000
    )
    heading_list = array_of(
        (array_of(map(literal, heading), "string") for heading in headings),
        "array<string>",
    )
    zeros = (
        counts.select(*rows)
        .distinct()
        .select("*", explode(expr(heading_list)).alias("_heading"))
    )
    zeros = zeros.select(
        *rows, *[col("_heading")[place] for place in range(len(columns))], lit(0)
    )
    table = (
        counts.union(zeros)
        .groupingSets([keys, list(rows), list(columns), []], *keys)
        .agg(
            (2 * grouping(rows[0]) + grouping(columns[0])).alias("_margin"),
            F.sum("n").alias("n"),
        )
    )
    kind = name_at(["cell", "row_total", "column_total", "total"], "_margin").alias(
        "kind"
    )
    return table.select(
        kind, *[coalesce(key, lit("All")).alias(key) for key in keys], "n"
    )


def column_agreement(
    frame: DataFrame, pairs: Sequence[tuple[str, str]], group: str
) -> DataFrame:
    """Per pair of columns: the rows in which they are equal, and the groups with a row in which they differ."""
    equal = [
        count_if(col(a) == col(b)).alias(f"equal_{number}")
        for number, (a, b) in enumerate(pairs)
    ]
    groups = frame.groupBy(group).agg(count("*").alias("n"), *equal)

    def figures(number: int, a: str, b: str) -> Column:
        return struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            coalesce(F.sum("n"), lit(0)).alias("n"),
            coalesce(F.sum(f"equal_{number}"), lit(0)).alias("agreeing"),
            try_divide(F.sum(f"equal_{number}"), F.sum("n")).alias("share"),
            count_if(col(f"equal_{number}") < col("n")).alias("groups_differing"),
        )

    totals = groups.agg(
        array(*[figures(number, *pair) for number, pair in enumerate(pairs)]).alias(
            "pairs"
        )
    )
    return totals.select(inline("pairs"))


def infer_measurement_levels(frame: DataFrame, key: str, label: str) -> dict[str, str]:
    """Each column's level from its name and type: 'binary', 'nominal', 'interval' or 'ordinal'."""

    def level(name: str, data_type: DataType) -> str:
        if name == label or "bin" in name:
            return "binary"
        if name == key or "cat" in name:
            return "nominal"
        return "interval" if get_type_category(data_type) == "float" else "ordinal"

    return {field.name: level(field.name, field.dataType) for field in frame.schema}


def column_metadata(
    frame: DataFrame, key: str, label: str, dropped: Collection[str] = ()
) -> DataFrame:
    """Role, level, keep flag and type per column, with the number of ``peers`` alike in role and level. No scan."""
    roles: Mapping[str, str] = {name: "input" for name in frame.columns} | {
        key: "id",
        label: "target",
    }
    levels = infer_measurement_levels(frame, key, label)
    peers = Counter((roles[name], level) for name, level in levels.items())
    dtypes = {
        field.name: "float" if get_type_category(field.dataType) == "float" else "int"
        for field in frame.schema
    }
    records = [
        (
            name,
            roles[name],
            level,
            name != key and name not in dropped,
            dtypes[name],
            peers[roles[name], level],
        )
        for name, level in levels.items()
    ]
    schema = "column_name string, role string, level string, kept boolean, dtype string, peers int"
    return create_local_table(frame.sparkSession, records, schema)
