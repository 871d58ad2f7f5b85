"""Jobs for car insurance policies, where claims are rare. Rows are deduplicated unless a job states otherwise."""

from foldwright.plans.policies.ingest import load_policy_files, policy_duplicate_rows

__all__ = [
    "load_policy_files",
    "policy_duplicate_rows",
]
