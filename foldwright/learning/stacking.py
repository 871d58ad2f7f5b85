"""Stacked ensembles (Wolpert, 1992): the base models' out-of-fold predictions are the features of a meta-learner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from foldwright.learning.cases import UNLABELLED, Cases, FitSpec
from foldwright.learning.learners import Learner
from foldwright.learning.validation import cross_fit, predicted_label


def add_base_predictions(
    cases: Cases, scores_df: DataFrame, base_models: Sequence[str]
) -> DataFrame:
    """Add one column per base model to the source rows, holding the mean predicted label across its fits.

    With one fit per fold, a labelled row gets its out-of-fold prediction, with no leakage from fits trained on it.
    An unlabelled row gets the fraction of folds that predict label 1.
    """
    prediction = predicted_label(col("scores")[0])
    agg_exprs = [
        avg(when(col("model") == name, prediction)).alias(name) for name in base_models
    ]
    return cases.attach(scores_df.groupBy("case", "part").agg(*agg_exprs))


def add_meta_predictions(
    df: DataFrame,
    key: str,
    base_models: Sequence[str],
    label: str,
    meta_learner: Learner,
) -> DataFrame:
    """Fit the meta-learner on the labelled rows' base predictions, and add its ``probability`` to all rows.

    Out-of-fold predictions are 0 or 1, so Spark aggregates any number of training rows into at most
    ``2 ** (len(base_models) + 1)`` counts. The meta-learner trains only on those.
    """
    cases = Cases.of(df, key, base_models, label)
    scores_df = cross_fit(
        cases, {"second_level": meta_learner}, [FitSpec([0], [0, UNLABELLED])]
    ).scores
    return cases.attach(
        scores_df.select("case", "part", col("scores")[0].alias("probability"))
    )
