"""Cross-validation: train named learners on some splits of the samples and evaluate them on others."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    stddev_pop,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from foldwright.arrow import to_lists, to_matrix
from foldwright.functions.arrays import array_mean
from foldwright.functions.numeric import to_indicator
from foldwright.learning.binning import Binning
from foldwright.learning.blocks import BlockTable
from foldwright.learning.cases import Cases, FitSpec
from foldwright.learning.learners import (
    Learner,
    Model,
    ModelLearner,
    SummationLearner,
    DataFrameLearner,
)
from foldwright.learning.training import TrainingJob, ModelSummarizer, run_jobs
from foldwright.operators.frames import create_local_table, name_at, union_all
from foldwright.operators.joins import LookupTable
from foldwright.operators.metrics import confusion_matrix
from foldwright.workspace import checkpoint, run_concurrently, ship_package

Metric = Callable[[Column, Column, Column], Column]


class CrossFitResult(NamedTuple):
    """``scores`` has columns model, fit, case, part, label, weight and scores; ``notes`` is keyed by (model, fit)."""

    scores: DataFrame
    notes: dict[tuple[str, int], Any]


def cross_fit(
    cases: Cases,
    learners: Mapping[str, Learner],
    fits: Sequence[FitSpec],
    summarizer: ModelSummarizer | None = None,
    may_copy: bool = True,
) -> CrossFitResult:
    """Train and score every learner from scratch on every fit spec.

    Models are discarded after scoring. ``summarizer`` extracts what to keep from each summation learner's model.
    If ``may_copy`` is false, small tables are not replicated to one task per fit, so all sizes use the same plan.
    """

    def run_summation_learners(bins: int | None, names: list[str]) -> CrossFitResult:
        job_keys = list(product(names, range(len(fits))))
        jobs = [
            TrainingJob(learners[name], fits[fit_index]) for name, fit_index in job_keys
        ]
        scores_df, summaries = run_jobs(
            BlockTable.pack(cases, bins, fits), jobs, summarizer, may_copy
        )
        key_columns = {
            "model": name_at(names, expr(f"int(job DIV {len(fits)})")),
            "fit": col("job") % len(fits),
        }
        return CrossFitResult(
            scores_df.withColumns(key_columns).drop("job"),
            {job_keys[job]: summary for job, summary in summaries.items()},
        )

    def run_dataframe_learner(name: str) -> CrossFitResult:
        return CrossFitResult(
            checkpoint(learners[name].score(cases, fits)).withColumn(
                "model", lit(name)
            ),
            {},
        )

    names_by_bins = defaultdict(list)
    for name, learner in learners.items():
        learner.check(cases)
        if isinstance(learner, SummationLearner):
            names_by_bins[learner.bins].append(name)
    runs = [
        partial(run_dataframe_learner, name)
        for name, learner in learners.items()
        if isinstance(learner, DataFrameLearner)
    ]
    runs += [
        partial(run_summation_learners, bins, names)
        for bins, names in names_by_bins.items()
    ]
    results = run_concurrently(cases.table.sparkSession, *runs)
    summaries = {
        key: summary for result in results for key, summary in result.notes.items()
    }
    return CrossFitResult(union_all(result.scores for result in results), summaries)


@dataclass(frozen=True)
class Classifier:
    """A trained model that scores any DataFrame with a ``features`` array column."""

    model: Model
    binning: Binning | None

    @classmethod
    def fit(
        cls,
        cases: Cases,
        learner: SummationLearner,
        train_splits: Sequence[int] = (0,),
        may_copy: bool = True,
    ) -> Classifier:
        return fit_classifiers(
            cases, [TrainingJob(learner, FitSpec(train_splits))], may_copy
        )[0]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.model.predict(
            self.binning.apply(features) if self.binning else features
        )

    def transform(
        self,
        df: DataFrame,
        output_col: str = "scores",
        predict_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Replace ``features`` with the model's scores, or with ``predict_fn`` applied to the model's input."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = to_matrix(batch["features"])
                values = (predict_fn or self.model.predict)(
                    self.binning.apply(x) if self.binning else x
                )
                yield batch.drop_columns("features").append_column(
                    output_col, to_lists(values.astype(float))
                )

        fields = [
            *df.drop("features").schema,
            StructField(output_col, ArrayType(DoubleType())),
        ]
        return df.mapInArrow(score_batches, StructType(fields))


def fit_classifiers(
    cases: Cases, jobs: Sequence[TrainingJob], may_copy: bool = True
) -> list[Classifier]:
    """Train and return one classifier per job, for scoring other DataFrames later."""

    def train_group(
        group_key: ModelLearner | int | None, job_ids: list[int]
    ) -> dict[int, Classifier]:
        fits = [FitSpec(jobs[job_id].fit.train) for job_id in job_ids]
        if isinstance(group_key, ModelLearner):
            return {
                job_id: Classifier(model, None)
                for job_id, model in zip(job_ids, group_key.models(cases, fits))
            }
        blocks = BlockTable.pack(cases, group_key, fits)
        train_only_jobs = [
            TrainingJob(jobs[job_id].learner, fit) for job_id, fit in zip(job_ids, fits)
        ]
        _, models = run_jobs(blocks, train_only_jobs, lambda model: model, may_copy)
        return {
            job_id: Classifier(models[i], blocks.view(fits[i]).space.binning)
            for i, job_id in enumerate(job_ids)
        }

    groups = defaultdict(list)
    for job_id, (learner, _) in enumerate(jobs):
        learner.check(cases)
        groups[learner if isinstance(learner, ModelLearner) else learner.bins].append(
            job_id
        )
    results = ChainMap(
        *run_concurrently(
            cases.table.sparkSession,
            *[partial(train_group, *group) for group in groups.items()],
        )
    )
    return [results[job_id] for job_id in range(len(jobs))]


def with_probabilities(
    df: DataFrame, model_groups: Mapping[str, Sequence[Model]]
) -> DataFrame:
    """Replace ``features`` with one array column per group, holding each model's positive-class probability."""
    ship_package(df.sparkSession)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, batch = to_matrix(batch["features"]), batch.drop_columns(
                "features"
            )
            for name, models in model_groups.items():
                batch = batch.append_column(
                    name,
                    to_lists(np.hstack([model.predict(features) for model in models])),
                )
            yield batch

    output_fields = [
        StructField(name, ArrayType(DoubleType())) for name in model_groups
    ]
    return df.mapInArrow(
        score_batches, StructType([*df.drop("features").schema, *output_fields])
    )


def score_distinct_features(
    df: DataFrame, key: str, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``features`` with the output columns of ``score_fn``, scoring each distinct feature vector once.

    Encoded or binned features have far fewer combinations than there are rows, and a join is cheaper than an ensemble.
    """
    distinct_df = df.select(col("features").alias("_features")).distinct()
    repartitioned_df = distinct_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "_features"
    )
    score_lookup = LookupTable.of(
        score_fn(repartitioned_df.withColumn("features", col("_features")))
    )
    return score_lookup.attach(
        df.withColumnRenamed("features", "_features"), ["_features"], key
    ).drop("_features")


def average_scores(scores_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Average each score across fits, grouped by case, part and label. ``names`` gives the output column names."""
    # Sort the few values first so that floating-point rounding, and hence the result, is deterministic.
    means = [
        array_mean(sort_array(collect_list(col("scores")[i])))
        for i in range(len(names))
    ]
    return scores_df.groupBy("case", "part", "label").agg(
        *[mean.alias(name) for mean, name in zip(means, names)]
    )


def predicted_label(probability: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0."""
    return to_indicator(probability > 0.5)


def accuracy(label: Column, probability: Column, weight: Column) -> Column:
    """Compute accuracy, the default metric. Metrics aggregate over samples that each represent ``weight`` rows."""
    return F.sum(weight * to_indicator(predicted_label(probability) == label)) / F.sum(
        weight
    )


def build_fold_report(
    scores_df: DataFrame, metric: Metric = accuracy, metric_name: str = "accuracy"
) -> DataFrame:
    """Report counts and the metric per binary model and ``fold``, with its mean and population stddev across folds."""
    label = col("label")
    probability = col("scores")[0]
    weight = col("weight")
    correct_weight = weight * to_indicator(predicted_label(probability) == label)
    folds_df = scores_df.groupBy("model", col("fit").alias("fold")).agg(
        F.sum(weight).alias("n"),
        F.sum(weight * label).alias("positives"),
        F.sum(correct_weight * label).alias("true_positives"),
        F.sum(correct_weight * (1 - label)).alias("true_negatives"),
        metric(label, probability, weight).alias(metric_name),
    )
    window = Window.partitionBy("model").orderBy("fold")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return folds_df.withColumns(
        {
            "cv_mean": avg(metric_name).over(window),
            "cv_std": stddev_pop(metric_name).over(window),
        }
    )


def compute_confusion_matrices(scores_df: DataFrame) -> DataFrame:
    """Compute each binary model's confusion matrix across all its fits."""
    predictions_df = scores_df.withColumns(
        {"truth": col("label"), "predicted": predicted_label(col("scores")[0])}
    )
    return confusion_matrix(predictions_df, ["model"], lit(2), "weight")


def build_leaderboard(report_df: DataFrame) -> DataFrame:
    """Rank the models in a fold report by descending mean, then by name. The rank is returned as ``place``."""
    models = (
        report_df.select("model", "cv_mean", "cv_std")
        .distinct()
        .orderBy(desc("cv_mean"), "model")
        .collect()
    )
    records = [(*row, rank) for rank, row in enumerate(models, 1)]
    return create_local_table(
        report_df.sparkSession,
        records,
        "model string, cv_mean double, cv_std double, place int",
    )


def note_gains(model: Model) -> np.ndarray | None:
    """Return a tree model's per-feature gains, or None for other models. A summarizer for :func:`cross_fit`."""
    return model.gains() if hasattr(model, "gains") else None


def rank_feature_importances(
    features: Sequence[str], gains: np.ndarray
) -> list[tuple[str, float, int]]:
    """Return (feature, normalised gain, rank), breaking ties by name. All-zero gains give uniform importances."""
    importances = (
        gains / gains.sum() if gains.any() else np.full(len(gains), 1 / len(gains))
    )
    ranked = sorted(
        zip(features, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )
    return [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)
    ]


def build_importance_table(
    cases: Cases, summaries: Mapping[tuple[str, int], np.ndarray | None], fit: int = 0
) -> DataFrame:
    """Return ``importance`` and rank (``place``) per model and feature, using the gains recorded for one fit."""
    records = [
        (model, *entry)
        for (model, fit_index), gains in summaries.items()
        if fit_index == fit and gains is not None
        for entry in rank_feature_importances(cases.names, gains)
    ]
    return create_local_table(
        cases.table.sparkSession,
        records,
        "model string, feature string, importance double, place int",
    )
