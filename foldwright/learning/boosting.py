"""Gradient-boosted trees with log loss, for binary and multiclass classification."""

from __future__ import annotations

from abc import abstractmethod
from collections import deque
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import ClassVar, NamedTuple

import numpy as np

from foldwright.learning.binning import Binning
from foldwright.learning.learners import (
    MarginUpdateRequest,
    Response,
    Request,
    TrainingRows,
    FeatureSpace,
    SummationLearner,
    SumRequest,
    MultiSumRequest,
    TrainingGenerator,
    sigmoid,
    softmax,
)
from foldwright.learning.trees import (
    TreeParams,
    Trees,
    sum_feature_gains,
    grow_trees,
    pack_targets_and_weights,
)

TreeGrowthGenerator = Generator[SumRequest, np.ndarray, Trees]
BoostingGenerator = Generator[Request, Response, list[Trees]]


def _margins_to_probabilities(margins: np.ndarray, num_classes: int) -> np.ndarray:
    return sigmoid(margins) if num_classes == 2 else softmax(margins, axis=0)


class _Derivatives(NamedTuple):
    """Negative gradient and Hessian of the log loss at the current margins, for the rows sampled in a round."""

    residual: np.ndarray
    curvature: np.ndarray
    count: np.ndarray


def _compute_derivatives(
    class_weights: np.ndarray, row_share: float, seed: tuple, rows: TrainingRows
) -> _Derivatives:
    def compute_weighted() -> _Derivatives:
        counts = rows.w if row_share == 1 else rows.draws.thinned(seed, row_share)
        weights = counts * class_weights.take(rows.y)
        residual, hessian = rows.cached("per row", compute_unweighted, rows.margin)
        return _Derivatives(weights * residual, weights * hessian, counts)

    def compute_unweighted() -> tuple[np.ndarray, np.ndarray]:
        """Compute per-row derivatives. Active rounds share these, as they differ only in their row samples."""
        num_classes = len(class_weights)
        probabilities = _margins_to_probabilities(rows.margin, num_classes)
        y_true = (
            rows.y if num_classes == 2 else rows.y == np.arange(num_classes)[:, None]
        )
        return y_true - probabilities, np.maximum(
            probabilities * (1 - probabilities), 1e-16
        )

    return rows.cached(
        "derivatives", compute_weighted, None if row_share == 1 else seed, rows.margin
    )


def _compute_targets(
    derivatives: Callable[[TrainingRows], _Derivatives],
    by_curvature: bool,
    rows: TrainingRows,
) -> np.ndarray:
    derivs = derivatives(rows)
    return pack_targets_and_weights(
        derivs.residual, derivs.curvature if by_curvature else derivs.count
    )


def _compute_leaf_sums(
    derivatives: Callable[[TrainingRows], _Derivatives],
    trees: Trees,
    rows: TrainingRows,
) -> np.ndarray:
    """Return each leaf's residual and Hessian sums, packed by :func:`pack_targets_and_weights`."""
    leaves, (residual, hessian, _) = trees.leaves_of(rows).ravel(), derivatives(rows)
    return pack_targets_and_weights(
        *(
            np.bincount(leaves, values.ravel(), len(trees.value))
            for values in (residual, hessian)
        )
    )[0]


def _compute_margin_updates(
    rates: np.ndarray, trees: Trees, rows: TrainingRows
) -> np.ndarray:
    return rates[:, None] * trees.value.take(trees.leaves_of(rows))


class _BoostingRound(NamedTuple):
    derivatives: Callable[[TrainingRows], _Derivatives]
    growing: TreeGrowthGenerator


class _PendingRound:
    """Wraps a round's generator, holding its pending ``request`` and, once it finishes, the resulting ``trees``."""

    def __init__(self, work: TreeGrowthGenerator):
        self._work = work
        self.request = next(work)
        self.trees = None

    def advance(self, response: np.ndarray) -> None:
        try:
            self.request = self._work.send(response)
        except StopIteration as stop:
            self.trees = stop.value


@dataclass(frozen=True)
class BoostedModel:
    """A boosted ensemble of one or more margins, each with a ``base``, a learning rate and one tree per round.

    Multiclass models have one margin per class. Binary models have one per learning rate being evaluated.
    """

    binning: Binning
    classes: int
    base: np.ndarray
    rates: np.ndarray
    stages: Sequence[Trees] = ()

    def margins(self, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
        return sum(
            (self.steps(trees, x) for trees in self.stages[:rounds]),
            self.base[:, None] + np.zeros(len(x)),
        )

    def steps(self, trees: Trees, x: np.ndarray) -> np.ndarray:
        """Return the margin updates from one round's trees."""
        return self.rates[:, None] * trees.predict(x)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _margins_to_probabilities(self.margins(x), self.classes).T

    def predict_variants(
        self, x: np.ndarray, variants: Sequence[Mapping[str, float]]
    ) -> np.ndarray:
        """Return the positive-class probability for each variant's learning ``rate`` and number of ``rounds``."""
        margins = self.margins(x, 0)
        scores = np.empty((len(x), len(variants)))
        for rounds, trees in enumerate(self.stages, 1):
            margins += self.steps(trees, x)
            for index, variant in enumerate(variants):
                if variant.get("rounds", len(self.stages)) == rounds:
                    scores[:, index] = sigmoid(
                        margins[
                            np.argmax(self.rates == variant.get("rate", self.rates[0]))
                        ]
                    )
        return scores

    def gains(self) -> np.ndarray:
        return sum_feature_gains(self.stages, self.binning)


@dataclass(frozen=True)
class _BaseBoosting(SummationLearner):
    """Base class for gradient-boosted tree learners.

    ``row_share`` and ``column_share`` are per-round subsampling fractions. ``features`` lists the feature indices to use.
    ``class_weights`` lists a weight per class, or is 'balanced' to give all classes the same total weight.
    ``start`` warm-starts training from a model with fewer rounds and the same hyperparameters.
    For binary classification, ``rate`` may list several learning rates, whose trees are then grown together.
    The Newton step is unbounded in a leaf of confidently misclassified rows, so it is clipped to ``longest_step`` log-odds.

    Sequential rounds need one table pass per tree level. ``staggered`` pipelines the rounds instead: each pass starts
    a round, adds a level to the active ones and computes the leaf values of the oldest, for ``rounds + depth`` passes
    in total. Leaf values still account for all earlier trees, but splits use gradients that are up to ``depth`` rounds
    stale, so this works best with small learning rates. New rounds do not overlap with those of ``start``.
    """

    rounds: int = 100
    rate: float | Sequence[float] = 0.1
    depth: int = 3
    row_share: float = 1.0
    column_share: float = 1.0
    class_weights: Sequence[float] | str | None = None
    features: Sequence[int] | None = None
    start: BoostedModel | None = None
    longest_step: float = 10.0
    staggered: bool = False
    bins: int = 32
    seed: int = 0

    multiclass = True
    nested = {"rounds": max, "rate": lambda rates: sorted(set(rates))}
    # Trees grown with Hessian row weights already have Newton steps as their leaf values.
    by_curvature: ClassVar[bool]

    @abstractmethod
    def _rules(self, num_features: int) -> TreeParams: ...

    @abstractmethod
    def _with_steps(self, trees: Trees, sums: np.ndarray) -> Trees:
        """Return the trees with node values set to the full Newton step from the packed residual and Hessian sums."""

    def features_read(self) -> Sequence[int] | None:
        return self.features

    def train(self, space: FeatureSpace) -> TrainingGenerator:
        class_counts = yield SumRequest(
            lambda rows: np.bincount(rows.y, rows.w, space.classes)
        )
        class_weights = self._weights(class_counts)
        log_priors = np.log(class_counts * class_weights + 1e-6)
        base, rates = map(
            np.array,
            np.broadcast_arrays(
                np.diff(log_priors) if space.classes == 2 else log_priors, self.rate
            ),
        )
        model = self.start or BoostedModel(space.binning, space.classes, base, rates)
        yield MarginUpdateRequest(lambda rows: model.margins(rows.x))
        boost = self._overlapping if self.staggered else self._one_by_one
        stages = yield from boost(
            self._rounds(space, class_weights, len(model.stages)), rates
        )
        return replace(model, stages=[*model.stages, *stages])

    def _rounds(
        self, space: FeatureSpace, class_weights: np.ndarray, first_round: int
    ) -> Iterator[_BoostingRound]:
        features = self.features or range(space.features)
        tree_params = self._rules(space.features)
        binning = space.binning.limited_to(features)
        # Sequential rounds aggregate only half of each level (histogram subtraction), which needs local histograms.
        remote = space.remote and self.staggered
        for round_index in range(first_round, self.rounds):
            seed = (self.seed, round_index)
            if self.column_share < 1:
                shuffled = np.random.default_rng([*seed, 1]).permutation(features)
                binning = space.binning.limited_to(
                    shuffled[: max(1, int(self.column_share * len(features)))]
                )
            derivatives = partial(
                _compute_derivatives, class_weights, self.row_share, seed
            )
            targets = partial(_compute_targets, derivatives, self.by_curvature)
            yield _BoostingRound(
                derivatives,
                grow_trees(
                    binning,
                    tree_params,
                    targets,
                    seed,
                    drifting=self.staggered,
                    remote=remote,
                ),
            )

    def _one_by_one(
        self, rounds: Iterator[_BoostingRound], rates: np.ndarray
    ) -> BoostingGenerator:
        stages = []
        for derivatives, tree_grower in rounds:
            trees = yield from tree_grower
            if not self.by_curvature:
                trees = yield from self._weighed(derivatives, trees)
            stages.append(self._held_back(trees))
            yield MarginUpdateRequest(
                partial(_compute_margin_updates, rates, stages[-1])
            )
        return stages

    def _overlapping(
        self, rounds: Iterator[_BoostingRound], rates: np.ndarray
    ) -> BoostingGenerator:
        """Pipeline the boosting rounds, applying their margin updates in order.

        Only the oldest round can be finalised, once its trees are grown and at least ``depth`` passes have elapsed.
        """
        stages, active_rounds = [], deque()
        for pass_index in count():
            if len(active_rounds) <= self.depth and (next_round := next(rounds, None)):
                active_rounds.append(
                    (
                        pass_index,
                        next_round.derivatives,
                        _PendingRound(next_round.growing),
                    )
                )
            if not active_rounds:
                return stages
            start_pass, derivatives, oldest = active_rounds[0]
            pending_rounds = [
                pending for _, _, pending in active_rounds if not pending.trees
            ]
            if (
                should_finalise := oldest.trees
                and pass_index - start_pass >= self.depth
            ):
                pending_rounds.append(
                    _PendingRound(self._weighed(derivatives, oldest.trees))
                )
            responses = (
                (yield MultiSumRequest([pending.request for pending in pending_rounds]))
                if pending_rounds
                else []
            )
            for pending, response in zip(pending_rounds, responses):
                pending.advance(response)
            if should_finalise:
                active_rounds.popleft()
                stages.append(self._held_back(pending_rounds[-1].trees))
                yield MarginUpdateRequest(
                    partial(_compute_margin_updates, rates, stages[-1])
                )

    def _weighed(
        self, derivatives: Callable[[TrainingRows], _Derivatives], trees: Trees
    ) -> TreeGrowthGenerator:
        return self._with_steps(
            trees,
            trees.subtree_sums(
                (yield SumRequest(partial(_compute_leaf_sums, derivatives, trees)))
            ),
        )

    def _held_back(self, trees: Trees) -> Trees:
        return replace(
            trees, value=trees.value.clip(-self.longest_step, self.longest_step)
        )

    def _weights(self, class_counts: np.ndarray) -> np.ndarray:
        if self.class_weights == "balanced":
            return class_counts.mean() / np.maximum(class_counts, 1)
        return np.array(self.class_weights or np.ones(len(class_counts)))


@dataclass(frozen=True)
class GradientBoosting(_BaseBoosting):
    """Gradient boosting (Friedman, 2001): trees fit the residuals by least squares, then each leaf takes a Newton step.

    ``feature_share`` is the fraction of features considered at each split.
    """

    smallest_leaf: int = 1
    feature_share: float = 1.0

    by_curvature = False

    def _rules(self, num_features: int) -> TreeParams:
        max_features = max(1, int(self.feature_share * num_features))
        return TreeParams(
            "squares", self.depth, self.smallest_leaf, features_per_split=max_features
        )

    def _with_steps(self, trees: Trees, sums: np.ndarray) -> Trees:
        return replace(trees, value=sums.real / np.maximum(sums.imag, 1e-9))


@dataclass(frozen=True)
class RegularisedBoosting(_BaseBoosting):
    """Second-order boosting with L1 and L2 penalties on the leaves (Chen and Guestrin, 2016).

    A split requires a gain above ``smallest_gain`` and a Hessian sum of at least ``smallest_child_weight`` per child.
    """

    smallest_child_weight: float = 1.0
    smallest_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0

    by_curvature = True

    def _rules(self, num_features: int) -> TreeParams:
        min_gain = max(self.smallest_gain, 1e-6)
        return TreeParams(
            "squares",
            self.depth,
            self.smallest_child_weight,
            smallest_gain=min_gain,
            l1=self.l1,
            l2=self.l2,
        )

    def _with_steps(self, trees: Trees, sums: np.ndarray) -> Trees:
        return replace(
            trees,
            value=TreeParams(l1=self.l1, l2=self.l2).value(sums),
            size=sums.imag.astype(np.float32),
        )
