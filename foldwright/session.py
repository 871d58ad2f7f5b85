"""Session defaults and the size thresholds that operators use to choose an execution strategy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.foldwright.rowsPerTask"
SMALL_TABLE_BYTES = "spark.foldwright.smallTableBytes"
VALUES_PER_BLOCK = "spark.foldwright.valuesPerBlock"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column triples the time needed to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming deduplication retains every key, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("foldwright").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks for sorting or joining."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup or count table may be broadcast."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(32 << 20)))


def values_per_block(spark: SparkSession) -> int:
    """Return the number of feature values packed into each training matrix."""
    return int(spark.conf.get(VALUES_PER_BLOCK, "2000000"))
