"""Compare stump boosting with scan reuse against one scan per round, using synthetic data."""

import numpy as np
import pytest

from foldwright.learning import stumps
from foldwright.learning.cases import Cases
from foldwright.operators.frames import create_local_table
from tests.support import run_and_count_jobs


def make_dataset(spark, rows):
    return Cases.of(
        create_local_table(spark, rows, "id bigint, a int, b int, target int"),
        "id",
        ["a", "b"],
        "target",
    )


def test_scan_reuse_produces_same_stumps(spark, monkeypatch, as_if_huge):
    samples = np.random.default_rng(0).integers(0, 4, (600, 3)).tolist()
    dataset = make_dataset(
        spark,
        [
            (key, a, b, int(a + b + noise > 4))
            for key, (a, b, noise) in enumerate(samples)
        ],
    )
    with_reuse, job_count = run_and_count_jobs(
        spark, lambda: stumps.boost_stumps(dataset, 300, 0.5)
    )
    assert (
        len(with_reuse) == 300
        and len({stump.split for stump in with_reuse[:10]}) > 2
        and job_count < 40
    )
    # Limit each scan to zero tracked splits, then to two.
    for sums_per_scan in (0, 64):
        monkeypatch.setattr(stumps, "_SUMS_PER_SCAN", sums_per_scan)
        np.testing.assert_allclose(
            stumps.boost_stumps(dataset, 10, 0.5), with_reuse[:10], rtol=1e-9
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, 0, 0), (2, 0, 0, 1)], [(1, 0, 0, 0), (2, 1, 0, 1)]]
)
def test_returns_no_stumps_when_no_split_exists_or_error_is_zero(spark, rows):
    assert stumps.boost_stumps(make_dataset(spark, rows), 5, 0.5) == []
