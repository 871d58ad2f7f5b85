"""Jobs that evaluate, ensemble and export scores logged by external models."""

from foldwright.plans.scores.ensembles import (
    prediction_file_export,
    score_member_correlation,
    score_soft_vote,
)
from foldwright.plans.scores.evaluation import (
    score_calibration,
    score_confusion_matrix,
    score_early_stopping,
    score_log_loss,
    score_macro_f1,
    score_normalized_gini,
)

__all__ = [
    "prediction_file_export",
    "score_calibration",
    "score_confusion_matrix",
    "score_early_stopping",
    "score_log_loss",
    "score_macro_f1",
    "score_member_correlation",
    "score_normalized_gini",
    "score_soft_vote",
]
