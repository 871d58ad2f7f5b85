"""Tests for the data that forest export collects to the driver."""

from foldwright.plans import passengers as jobs
from tests.support import get_physical_plan


def test_export_does_not_collect_or_broadcast_node_rows(spark, odd_source, monkeypatch):
    collected_cols = []
    df_class = type(spark.range(0))
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_cols.extend(df.columns) or to_arrow(df),
    )
    nodes_df = jobs.passenger_forest_export(spark, odd_source, trees=3)
    assert "left_node" not in collected_cols and "Broadcast" not in get_physical_plan(
        nodes_df
    )
    assert nodes_df.filter("node = 0").count() == 3
