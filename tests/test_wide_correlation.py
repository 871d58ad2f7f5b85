"""Compare tiled correlations with NumPy results on pairwise-complete observations."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from foldwright.operators import wide_correlation
from foldwright.operators.wide_correlation import wide_correlations
from foldwright.workspace import settings
from tests.support import to_pandas


def assert_pairwise_complete(actual, input_pdf):
    columns = {name: input_pdf[name].to_numpy(float) for name in input_pdf}
    counts = []
    expected = []
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    for a, b in pairs:
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        counts.append(len(x))
        expected.append(
            np.corrcoef(x - x[0], y - y[0])[0, 1]
            if len(x) and np.ptp(x) and np.ptp(y)
            else np.nan
        )
    assert (
        list(zip(actual.column_a, actual.column_b)) == pairs
        and actual.n.tolist() == counts
    )
    np.testing.assert_allclose(actual.correlation, expected, rtol=0, atol=1e-11)


def test_handles_missing_values_offsets_and_constants_across_tiles_batches_and_scans(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    row_index = np.arange(500)
    base = rng.normal(size=500)
    input_pdf = pd.DataFrame(
        {
            "base": base,
            "Far.off": 1e12 + base + rng.normal(size=500),
            "constant": np.full(500, 0.1),
            "constant_where_even": np.where(row_index % 2, base * 1e6, 0.3),
            "faint_where_even": np.where(row_index % 2, base, 1e9 + base * 1e-3),
            "even_only": np.where(row_index % 2, np.nan, base**2),
            "late": np.where(row_index < 400, np.nan, -base),
            "never": np.full(500, np.nan),
            "once": np.where(row_index == 7, 1.0, np.nan),
            "step": np.where(row_index < 250, 0.1, 0.7),
            "unbounded": np.where(row_index % 50, base**3, np.inf),
        }
    )
    monkeypatch.setattr(wide_correlation, "_BYTES_PER_SCAN", 3000)
    df = spark.createDataFrame(
        pa.Table.from_pandas(input_pdf).rename_columns(list("abcdefghijk"))
    ).toDF(*input_pdf)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = to_pandas(
            wide_correlations(df, list(input_pdf), tile_width=4), "column_a", "column_b"
        )
    assert_pairwise_complete(actual, input_pdf)


def test_empty_input_returns_all_column_pairs(spark):
    result_df = wide_correlations(
        spark.range(0).selectExpr("id AS a", "id AS b"), ["b", "a"]
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", "a", 0, None),
        ("a", "b", 0, None),
        ("b", "b", 0, None),
    ]
