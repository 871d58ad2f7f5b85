"""Jobs for ship passenger data, from raw CSV ingestion to survival predictions."""

from foldwright.plans.passengers.charts import (
    passenger_age_box_stats,
    passenger_age_density,
    passenger_age_histogram,
    passenger_age_violins,
    passenger_facet_counts,
    passenger_fare_density_histogram,
    passenger_mean_intervals,
    passenger_pair_grid,
    passenger_quantile_and_width_bins,
    passenger_survival_intervals,
)
from foldwright.plans.passengers.classifiers import (
    passenger_adaboost_rounds,
    passenger_linear_discriminant,
    passenger_logistic_regression,
    passenger_naive_bayes_cv,
)
from foldwright.plans.passengers.exploration import (
    passenger_correlation_matrix,
    passenger_crosstab,
    passenger_cumulative_survival,
    passenger_exploration_report,
    passenger_grouped_summary,
    passenger_null_patterns,
    passenger_raw_correlations,
    passenger_text_summary,
    passenger_title_profile,
    passenger_value_counts,
)
from foldwright.plans.passengers.features import (
    passenger_banded_features,
    passenger_onehot_features,
    passenger_stacking_features,
    passenger_text_tokens,
)
from foldwright.plans.passengers.ingest import (
    passenger_csv_ingest,
    passenger_csv_type_inference,
)
from foldwright.plans.passengers.neighbours import (
    passenger_approximate_neighbours,
    passenger_nearest_neighbours,
    passenger_neighbour_sweep,
    passenger_wide_neighbours,
)
from foldwright.plans.passengers.saved_forest import (
    passenger_forest_export,
    score_passenger_forest,
)
from foldwright.plans.passengers.splits import (
    passenger_ordered_folds,
    passenger_stacked_positions,
    passenger_stratified_split,
)
from foldwright.plans.passengers.text_indicators import (
    passenger_text_indicator_submission,
)

__all__ = [
    "passenger_adaboost_rounds",
    "passenger_age_box_stats",
    "passenger_age_density",
    "passenger_age_histogram",
    "passenger_age_violins",
    "passenger_approximate_neighbours",
    "passenger_banded_features",
    "passenger_correlation_matrix",
    "passenger_crosstab",
    "passenger_csv_ingest",
    "passenger_csv_type_inference",
    "passenger_cumulative_survival",
    "passenger_exploration_report",
    "passenger_facet_counts",
    "passenger_fare_density_histogram",
    "passenger_forest_export",
    "passenger_grouped_summary",
    "passenger_linear_discriminant",
    "passenger_logistic_regression",
    "passenger_mean_intervals",
    "passenger_naive_bayes_cv",
    "passenger_nearest_neighbours",
    "passenger_neighbour_sweep",
    "passenger_null_patterns",
    "passenger_onehot_features",
    "passenger_ordered_folds",
    "passenger_pair_grid",
    "passenger_quantile_and_width_bins",
    "passenger_raw_correlations",
    "passenger_stacked_positions",
    "passenger_stacking_features",
    "passenger_stratified_split",
    "passenger_survival_intervals",
    "passenger_text_indicator_submission",
    "passenger_text_summary",
    "passenger_text_tokens",
    "passenger_title_profile",
    "passenger_value_counts",
    "passenger_wide_neighbours",
    "score_passenger_forest",
]
