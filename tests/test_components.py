"""Tests for the per-task memory usage of PCA projection."""

import tracemalloc

import numpy as np
import pyarrow as pa

from foldwright.arrow import to_lists
from foldwright.operators.components import PrincipalComponents


def test_projection_peak_memory_is_below_batch_size(spark, monkeypatch):
    df = spark.range(1).selectExpr("array(1) AS pixels")
    monkeypatch.setattr(type(df), "mapInArrow", lambda df, func, schema: func)
    project = PrincipalComponents(np.zeros(784), np.eye(784)[:4]).transform(
        df, "pixels"
    )
    batch = pa.record_batch({"pixels": to_lists(np.ones((10_000, 784), np.int32))})
    tracemalloc.start()
    try:
        num_rows = sum(map(len, project(iter([batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_rows == 10_000 and peak_bytes < batch.nbytes
