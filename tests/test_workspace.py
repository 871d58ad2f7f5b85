from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from foldwright.workspace import (
    ScratchFolder,
    checkpoint,
    settings,
    get_shared_folder,
    staged,
    rebind_with_settings,
)


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staged_files_are_deleted_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), staged(
        spark.range(5)
    ) as staged_df:
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 5 and all(file.exists() for file in files)
        raise RuntimeError("stopped")
    assert files and not any(file.exists() for file in files)


def test_large_rows_are_stored_one_per_row_group(spark):
    scratch = ScratchFolder(spark, "test")
    assert scratch.store(spark.range(0, 3, 1, 1), large_rows=True).count() == 3
    (file,) = Path(urlparse(scratch.path).path).glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups == 3
    scratch.discard()
    assert not file.exists()


def test_rebind_with_settings_does_not_modify_original_session(spark):
    aqe_key = "spark.sql.adaptive.enabled"
    original_views = spark.catalog.listTables("global_temp")
    with settings(spark, {"made.up.option": "passed on"}):
        first_df, second_df = (
            rebind_with_settings(spark.range(5), {aqe_key: "false"}) for _ in range(2)
        )
    assert first_df.count() == 5 and first_df.sparkSession is second_df.sparkSession
    assert [
        first_df.sparkSession.conf.get(key) for key in (aqe_key, "made.up.option")
    ] == ["false", "passed on"]
    assert (
        spark.conf.get(aqe_key) == "true"
        and spark.catalog.listTables("global_temp") == original_views
    )
