import pytest

from foldwright.workspace import settings


@pytest.fixture
def few_tasks(spark):
    """Reduce shuffle partitions and disable whole-stage codegen to speed up the many short jobs on tiny tables."""
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 2, "spark.sql.codegen.wholeStage": "false"},
    ):
        yield
