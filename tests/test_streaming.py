"""Streaming results must match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import shutil

import pyarrow.parquet as pq
import pytest

from foldwright import streaming
from foldwright.catalog import get_equivalent_sql
from foldwright.sources.outputs import Outputs
from foldwright.streaming.upsert import UpsertTable
from tests import made_up
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def feed(spark, tmp_path):
    """Add a file to a source table, stream all available data, and assert the output matches the batch result."""

    def run(job, table_name, rows=None):
        table_dir = tmp_path / "source" / f"{table_name}.parquet"
        if rows is not None:
            made_up.write(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
                table_name,
                rows,
            )
        result_df = job(spark, str(tmp_path / "source"), str(tmp_path / "output"))
        assert_same_rows(
            result_df.toArrow(),
            run_sql(get_equivalent_sql()[job.__name__], tmp_path / "source"),
        )

    return run


def remove_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit log entry to simulate the stream stopping just before the commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (tmp_path / "output/checkpoint/commits" / filename).unlink(missing_ok=True)


def test_small_upsert_writes_only_batch_rows(spark, tmp_path):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    initial_df = spark.range(100_000).selectExpr("id", "0 AS version")
    table = UpsertTable(
        Outputs(spark, str(tmp_path)), "table", initial_df.schema, "id", ["version"]
    )
    table.merge(initial_df, 0)
    initial_count = count_rows_on_disk()
    table.merge(spark.range(99_950, 100_050).selectExpr("id", "1 AS version"), 1)
    assert count_rows_on_disk() - initial_count == 100
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 99_950,
        1: 100,
    }


def test_policy_stream_appends_exactly_once_without_refitting(spark, feed, tmp_path):
    job = streaming.stream_policy_preparation
    new_policies = made_up.make_policies(60, seed=4)
    made_up.write(
        tmp_path / "source/policies_train.parquet",
        "policies_train",
        made_up.make_policies(500, seed=3),
    )
    feed(job, "policies_test", new_policies[:20])
    feed(job, "policies_test", new_policies[20:])
    expected = run_sql(get_equivalent_sql()[job.__name__], tmp_path / "source")
    remove_checkpoint_commit(tmp_path, 1)
    made_up.write(
        tmp_path / "source/policies_train.parquet",
        "policies_train",
        made_up.make_policies(50, seed=9),
    )
    assert_same_rows(
        job(spark, str(tmp_path / "source"), str(tmp_path / "output")).toArrow(),
        expected,
    )
