"""Deterministic random sampling keyed by case or node, independent of block and batch boundaries."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

# The multipliers of the SplitMix64 bit mixer.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_MAX_STDDEVS = 9


@lru_cache(maxsize=64)
def seeded_keys(seed: tuple[int, ...], count: int, first: int = 0) -> np.ndarray:
    """Return ``count`` keys from the seed's pseudorandom sequence, starting at offset ``first``."""
    keys = np.random.SeedSequence(seed).generate_state(first + count, np.uint64)[first:]
    keys.flags.writeable = False
    return keys


def mix_hash(keys: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        keys = keys ^ (keys >> 30)
        keys *= multiplier
    return keys


def uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key to a uniform value in [0, 1)."""
    return (mix_hash(keys) >> 11).view(np.int64) * 2.0**-53


@dataclass(frozen=True)
class RowSampler:
    """Samples cases by key hash and weight. ``row`` maps each case to a row index in a block of size ``rows``."""

    key_hash: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    rows: int

    @property
    def cases(self) -> int:
        return len(self.row)

    def resampled(
        self, seed: tuple[int, ...], num_samples: int, first: int = 0
    ) -> np.ndarray:
        """Return Poisson bootstrap counts by sample (starting at ``first``) and row, with the row weight as mean."""
        return self._by_row(self._counts(self._uniform(seed, num_samples, first), None))

    def thinned(self, seed: tuple[int, ...], share: float) -> np.ndarray:
        """Return counts per block row after Bernoulli sampling its source rows with probability ``share``."""
        return self._by_row(self._counts(self._uniform(seed, 1), share))[0]

    def dealt(self, seed: tuple[int, ...], num_splits: int) -> np.ndarray:
        """Assign each case's source rows to splits round-robin from a random offset; return counts by row and split."""
        offsets = (
            np.arange(num_splits)[:, None]
            + (self._uniform(seed, 1) * num_splits).astype(int)
        ) % num_splits
        return self._by_row((self.weight + offsets) // num_splits).T

    def _uniform(
        self, seed: tuple[int, ...], num_samples: int, first: int = 0
    ) -> np.ndarray:
        return uniform(
            self.key_hash.view(np.uint64)
            + seeded_keys(seed, num_samples, first)[:, None]
        )

    def _counts(self, uniform_draws: np.ndarray, share: float | None) -> np.ndarray:
        counts = np.empty(uniform_draws.shape)
        for weight, case_indices in self._by_weight:
            min_count, cdf = _compute_count_cdf(weight, share)
            draws = uniform_draws[:, case_indices]
            counts[:, case_indices] = min_count + (
                draws > cdf[0] if len(cdf) == 1 else np.searchsorted(cdf, draws)
            )
        return counts

    def _by_row(self, counts: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self.row, sample, self.rows) for sample in counts], dtype=float
        )

    @cached_property
    def _by_weight(self) -> list[tuple[int, np.ndarray | slice]]:
        order = np.argsort(self.weight, kind="stable")
        weights, starts = np.unique(
            self.weight[order].astype(np.int64), return_index=True
        )
        return list(
            zip(
                weights.tolist(),
                np.split(order, starts[1:]) if len(weights) > 1 else [slice(None)],
            )
        )


@lru_cache(maxsize=1024)
def _compute_count_cdf(weight: int, share: float | None) -> tuple[int, np.ndarray]:
    """Return the minimum count and CDF of a truncated Poisson distribution, or binomial if ``share`` is given."""
    mean = weight * (share or 1)
    half_width = _MAX_STDDEVS * (math.sqrt(mean) + 1)
    min_count = max(0, int(mean - half_width))
    max_count = int(min(mean + half_width, weight if share else math.inf))
    counts = np.arange(min_count, max_count)
    pmf_ratios = ((weight - counts) * share / (1 - share) if share else weight) / (
        counts + 1
    )
    log_pmf = np.append(0, np.cumsum(np.log(pmf_ratios)))
    cumulative_mass = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return min_count, cumulative_mass[:-1] / cumulative_mass[-1]
