"""Test deduplicated scoring, where a large ensemble scores each distinct feature vector once."""

import numpy as np
import pytest

from foldwright.learning.validation import score_distinct_features
from foldwright.session import ROWS_PER_TASK, SMALL_TABLE_BYTES
from foldwright.sources.tables import read_table
from foldwright.workspace import settings


@pytest.mark.parametrize("small_table_bytes", [0, 1 << 20])
def test_scores_all_rows_with_duplicate_keys_and_nulls(spark, small_table_bytes):
    input_df = spark.range(90).selectExpr(
        "nullif(id % 50, 0) AS key", "array(double(nullif(id % 3, 0)), 1D) AS features"
    )

    def score(df):
        return df.selectExpr("*", "coalesce(features[0], -1) AS score").drop("features")

    with settings(spark, {SMALL_TABLE_BYTES: small_table_bytes, ROWS_PER_TASK: 10}):
        scored_df = score_distinct_features(input_df, "key", score)
        assert sorted(scored_df.collect(), key=repr) == sorted(
            score(input_df).collect(), key=repr
        )
