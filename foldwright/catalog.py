"""Registry of built-in jobs, with equivalent SQL for those that produce exact results."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from foldwright import streaming
from foldwright.plans import (
    households,
    id_lists,
    images,
    missing_values,
    passengers,
    policies,
    scores,
)

JOB_MODULES = (
    missing_values,
    id_lists,
    passengers,
    policies,
    households,
    images,
    scores,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs available from the command line, keyed by name."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def get_equivalent_sql() -> dict[str, str]:
    """Map job names to DuckDB queries over the input tables that return the same rows as the jobs."""
    jobs = get_jobs()
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
        if path.stem in jobs
    }
