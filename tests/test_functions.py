import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, format_string, lit

from foldwright.functions import arrays, numeric, randomness, text
from foldwright.functions.sql_text import literal, quoted, transform_memoized
from foldwright.operators.frames import create_local_table
from foldwright.operators.joins import measure_table_bytes


@pytest.fixture
def apply(spark):
    def evaluate(func, values, dtype):
        return [
            row[0]
            for row in create_local_table(spark, zip(values), f"x {dtype}")
            .select(func(col("x")))
            .collect()
        ]

    return evaluate


def test_title_extraction_rules_differ(apply):
    # Fictional names.
    names = ["Doe, the Countess. of X", "St.Doe,Mr. A", "Nobody", None]
    assert apply(text.dotted_word, names, "string") == ["Countess", "St", None, None]
    assert apply(text.spaced_dotted_word, names, "string") == ["Countess", "", "", None]
    assert apply(text.phrase_after_comma, names, "string") == [
        "the Countess",
        "Mr",
        None,
        None,
    ]


def test_code_prefix(apply):
    codes = ["12345", "A/5. 77", "W./C. 9", "12\n", " ./ "]
    assert apply(text.code_prefix, codes, "string") == ["X", "A5", "WC", "12\n", ""]


def test_yes_no_number_parses_only_yes_no_and_plain_numbers(apply):
    values = ["yes", "no", "2.5", "Yes", ".5", "1e3"]
    assert apply(text.yes_no_number, values, "string") == [1, 0, 2.5, None, None, None]


def test_format_decimal_rounds_half_up(spark):
    midpoints_df = spark.range(1_000_000).select(
        "id", format_string("0.%06d5", "id").cast("double").alias("x")
    )
    expected = format_string(
        "%d.%06d", expr("(id + 1) DIV 1000000"), (col("id") + 1) % 1_000_000
    )
    assert midpoints_df.filter(text.format_decimal(col("x"), 6) != expected).isEmpty()


def test_format_decimal_avoids_scientific_notation(apply):
    formatted = apply(lambda x: text.format_decimal(x, 6), [4e-5, 1e-9, 1.0], "double")
    assert formatted == ["0.000040", "0.000000", "1.000000"]


def test_bucketize_uses_right_closed_intervals(apply):
    values = [0.0, 16.0, 16.5, 32.0, 80.0, None]
    assert apply(lambda x: numeric.bucketize(x, [16, 32]), values, "double") == [
        0,
        0,
        1,
        1,
        2,
        None,
    ]


def test_recode_can_keep_unmapped_values(apply):
    recoded = apply(
        lambda x: numeric.recode(x, {"Miss": ["Mlle", "Ms"]}, x),
        ["Ms", "Mr", None],
        "string",
    )
    assert recoded == ["Miss", "Mr", None]


def test_numeric_functions_handle_edge_cases(apply):
    assert apply(numeric.log_or_zero, [math.e, 0.0, -3.0, None], "double") == [
        1,
        0,
        0,
        0,
    ]
    assert apply(
        numeric.finite_or, [2.0, math.inf, -math.inf, math.nan, None], "double"
    ) == [2, 0, 0, 0, 0]
    assert apply(numeric.softplus, [-1000.0, 1000.0], "double") == [0, 1000]
    assert apply(numeric.clipped, [0.0, 1.0, None], "double") == [1e-7, 1 - 1e-7, None]


def test_array_functions(apply):
    assert apply(arrays.argmax, [[0.2, 0.4, 0.4], None], "array<double>") == [1, None]
    complete = apply(
        lambda x: arrays.is_complete(x, 2),
        [[0, 2], [0, 0], [1], [0, None], None],
        "array<int>",
    )
    assert complete == [True, True, False, False, False]
    assert apply(lambda x: arrays.reshape(x, 2, 3), [list(range(6))], "array<int>") == [
        [[0, 1, 2], [3, 4, 5]]
    ]
    assert apply(
        lambda x: arrays.crop(x, 3, [1], [2, 0]), [list(range(6))], "array<int>"
    ) == [[5, 3]]


def test_random_samples_match_distributions_regardless_of_partitioning(spark):
    random_cols = [
        randomness.uniform("a", "id"),
        randomness.normal("b", "id"),
        randomness.random_integer(lit(15), lit(44), "c", "id"),
    ]
    samples, repartitioned = (
        np.array(spark.range(0, 20_000, 1, n).select(random_cols).collect())
        for n in (1, 7)
    )
    assert (samples == repartitioned).all()
    np.testing.assert_allclose(samples[:, :2].mean(axis=0), [0.5, 0], atol=0.025)
    np.testing.assert_allclose(samples[:, :2].std(axis=0), [12**-0.5, 1], atol=0.025)
    assert set(samples[:, 2]) == set(range(15, 44))


@pytest.mark.parametrize(
    "value", ["it's", "a\\b", "${spark.app.name}", "𠮷", "", 0.1 + 0.2, -7, None]
)
def test_sql_literals_round_trip(spark, value):
    assert (
        spark.range(1)
        .selectExpr(f"{literal(value)} AS {quoted('a.b `c`')}")
        .first()["a.b `c`"]
        == value
    )


def test_transform_memoized_evaluates_duplicate_elements_once(apply):
    memoized_expr = expr(
        transform_memoized(
            "x", "pair", "struct(pair.a * 2 AS doubled, rand(0) AS draw)"
        )
    )
    pairs = [
        {"a": 1, "b": None},
        {"a": 2, "b": 0.5},
        {"a": 1, "b": None},
        {"a": 1, "b": 0.5},
    ]
    actual, empty, null = apply(
        lambda _: memoized_expr, [pairs, [], None], "array<struct<a: int, b: double>>"
    )
    assert (
        [result.doubled for result in actual] == [2, 4, 2, 2]
        and empty == []
        and null is None
    )
    assert (
        actual[0].draw == actual[2].draw
        and len({result.draw for result in actual}) == 3
    )


def test_table_size_includes_nested_fields(spark):
    flat = "struct(id, id AS a, id AS b, id AS c)"
    nested = "struct(id, struct(id AS a, id AS b, id AS c) AS rest)"
    sizes = [
        measure_table_bytes(
            spark.range(3).selectExpr(f"array({entry}, {entry}) AS list")
        )
        for entry in (flat, nested)
    ]
    assert sizes == [3 * (8 + 2 * 4 * 8)] * 2
