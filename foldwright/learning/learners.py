"""DataFrame and summation learner interfaces used in cross-validation, tuning and stacking."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass, field
from operator import is_not
from typing import Any, ClassVar, NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from foldwright.learning.binning import Binning
from foldwright.learning.cases import Cases, FitSpec
from foldwright.learning.draws import RowSampler


class Learner(ABC):
    """Base class for learners. Binary-only unless ``multiclass`` is set; null features require ``bins``."""

    multiclass: bool = False
    bins: int | None = None

    def check(self, cases: Cases) -> None:
        """Raise if the cases have a class count or null features that this learner does not support."""
        if cases.classes > 2 and not self.multiclass:
            raise ValueError(f"{type(self).__name__} takes only two classes")
        if not self.bins:
            cases.check_complete()


class DataFrameLearner(Learner):
    """A learner implemented with DataFrame operations, such as a join or a ``pyspark.ml`` estimator."""

    @abstractmethod
    def score(self, cases: Cases, fits: Sequence[FitSpec]) -> DataFrame:
        """Run each fit and return the columns fit, case, part, label, weight and ``scores`` for the cases it scores."""


class ModelLearner(DataFrameLearner):
    """A DataFrame learner whose fitted models can be reused to score other tables."""

    @abstractmethod
    def models(self, cases: Cases, fits: Sequence[FitSpec]) -> list[Model]:
        """Return one trained model per fit."""


@dataclass
class TrainingRows:
    """One block of a fit's training data: features ``x``, labels ``y`` and row counts ``w``, which may be 0.

    ``margin`` accumulates the updates from every :class:`MarginUpdateRequest` so far. ``cache`` may be cleared
    between any two requests.
    """

    block: int
    x: np.ndarray
    y: np.ndarray
    w: np.ndarray
    draws: RowSampler
    margin: np.ndarray | float = 0.0
    cache: dict = field(default_factory=dict)

    def cached(
        self, name: str, compute: Callable[[], Any], *dependencies: object
    ) -> Any:
        """Return a cached value, recomputing it when any of the ``dependencies`` changes (compared by identity)."""
        if name not in self.cache or any(
            map(is_not, self.cache[name][0], dependencies)
        ):
            self.cache[name] = dependencies, compute()
        return self.cache[name][1]


class SumRequest(NamedTuple):
    """A request to sum an array over all blocks, optionally applying ``then`` to the sum and the feature space.

    ``then`` runs where the final reduce happens, to avoid transferring a large sum. ``size`` is the sum's size in
    bytes, if known.
    """

    of: Callable[[TrainingRows], np.ndarray]
    then: Callable[[np.ndarray, FeatureSpace], Any] | None = None
    size: int = 0


class MultiSumRequest(NamedTuple):
    """A request to compute several sums in a single pass. The response is a list."""

    each: Sequence[SumRequest]


class MarginUpdateRequest(NamedTuple):
    """A request to add an array to every block's running margin."""

    of: Callable[[TrainingRows], np.ndarray]


class FeatureSpace(NamedTuple):
    """Dataset metadata available before any rows are read. ``remote`` means every response has to be collected."""

    features: int
    classes: int
    binning: Binning | None
    remote: bool = False


class Model(Protocol):
    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one row of scores per input row: the probability of label 1, or of every class if multiclass."""


Request = SumRequest | MultiSumRequest | MarginUpdateRequest
Response = np.ndarray | tuple | list | None
TrainingGenerator = Generator[Request, Response, Model]


class SummationLearner(Learner):
    """A learner in summation form (Chu et al., 2006), which accesses the data only through fixed-size sums.

    ``train`` yields requests, receives their responses and finally returns the model. Since it never holds rows, the
    same code scales to any row count, and requests from many fits can be batched into one pass over the table.

    A learner with ``bins`` receives binned features. ``nested`` lists the hyperparameters for which one fit can cover
    several values, each mapped to a function that picks the value to train with. The model then scores the individual
    values in ``predict_variants``.
    """

    nested: ClassVar[Mapping[str, Callable]] = {}
    fits_per_pass: int = 50

    def nodes(self, num_cases: int) -> int:
        """Estimate the tree node count of a model trained on ``num_cases`` cases, if that count can be large."""
        return 0

    def features_read(self) -> Sequence[int] | None:
        """Return the feature indices read by a learner with ``bins``, or None if it reads all features."""
        return None

    @abstractmethod
    def train(self, space: FeatureSpace) -> TrainingGenerator: ...


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def softmax(margins: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=axis, keepdims=True))
    return exp_margins / exp_margins.sum(axis=axis, keepdims=True)
