"""Jobs for household poverty survey data, from raw member responses to predictions for household heads."""

from foldwright.plans.households.audits import (
    household_column_audit,
    household_count_agreement,
    household_rent_density,
    household_top_correlations,
)

__all__ = [
    "household_column_audit",
    "household_count_agreement",
    "household_rent_density",
    "household_top_correlations",
]
