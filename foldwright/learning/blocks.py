"""Cases packed into matrices of bounded size, so that repeated passes don't decode them row by row."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from foldwright.arrow import to_lists, to_matrix
from foldwright.learning.binning import Binning, SharedBinEncoding
from foldwright.learning.cases import UNLABELLED, Cases, FitSpec
from foldwright.learning.draws import RowSampler
from foldwright.learning.learners import Model, TrainingRows, FeatureSpace
from foldwright.session import values_per_block
from foldwright.workspace import checkpoint, ship_package

_MAX_CASES_PER_BLOCK = 50_000
_BLOCKS_PER_TASK = 32
# Bin a few columns at a time to keep intermediate results in the CPU cache.
_VALUES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class FeatureView:
    """A raw or binned view of the stored features, shared by fits with the same training parts.

    For most columns the bin is ``code - 1`` clipped to ``[0, last_bins[column]]``, so they are binned with
    vectorized arithmetic. The rest use the ``bins_by_code`` lookup tables. Columns not in ``used`` stay 0.
    """

    space: FeatureSpace
    last_bins: np.ndarray | None = None
    bins_by_code: Mapping[int, np.ndarray] | None = None
    used: np.ndarray | None = None

    @classmethod
    def of(cls, space: FeatureSpace, encoding: SharedBinEncoding | None) -> FeatureView:
        if encoding is None:
            return cls(space)
        lookup_tables = encoding.bins_by_code(space.binning)
        last_bins = np.array(
            [bins.max() for bins in lookup_tables], space.binning.empty(0).dtype
        )
        shifted_codes = [
            (np.arange(len(bins)) - 1).clip(0, last_bin)
            for bins, last_bin in zip(lookup_tables, last_bins.tolist())
        ]
        return cls(
            space,
            last_bins,
            {
                column: bins
                for column, bins in enumerate(lookup_tables)
                if (bins != shifted_codes[column]).any()
            },
        )

    def limited_to(self, features: Sequence[int] | None) -> FeatureView:
        """Return a view restricted to the given features, or this view if none are given."""
        return (
            replace(self, used=self.space.binning.limited_to(features).layout.columns)
            if features
            else self
        )

    def matrix(self, columns: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        def select_rows(values: np.ndarray) -> np.ndarray:
            return (
                values[..., rows]
                if isinstance(rows, slice)
                else values.take(rows, axis=-1)
            )

        if (binning := self.space.binning) is None:
            return select_rows(columns).T.copy()
        binned = binning.empty(len(select_rows(columns[0]))).T
        shifted_columns = []
        binned.fill(0)
        for column in range(len(binned)) if self.used is None else self.used.tolist():
            if column in self.bins_by_code:
                codes = select_rows(columns[binning.feature_of_column[column]])
                self.bins_by_code[column].take(codes, out=binned[column], mode="clip")
            else:
                shifted_columns.append(column)
        chunk_size = _VALUES_PER_CHUNK // columns.shape[1] + 1
        for start in range(0, len(shifted_columns), chunk_size):
            chunk = shifted_columns[start : start + chunk_size]
            codes = select_rows(columns[binning.feature_of_column[chunk]])
            # Boolean mask arithmetic is much faster than taking the minimum with a per-column bound.
            codes -= codes > 0
            last_bins = self.last_bins[chunk, None].astype(codes.dtype)
            codes -= (codes > last_bins) * (codes - last_bins)
            binned[chunk] = codes
        return binned.T


@dataclass(frozen=True)
class Block:
    """Deduplicated feature ``columns`` and labels ``y`` for a group of cases. ``row`` maps each case to its row.

    The columns are stored as the rows of one matrix, which deserializes much faster than one array per column.
    """

    number: int
    columns: np.ndarray
    y: np.ndarray
    row: np.ndarray
    part: np.ndarray
    weight: np.ndarray
    key_hash: np.ndarray
    case: pa.Array

    @classmethod
    def of(
        cls, number: int, cases: pa.Table, encoding: SharedBinEncoding | None
    ) -> Block:
        """Build a block of deduplicated rows, sorted by value so that sums over them are deterministic."""
        features = to_matrix(cases["features"])
        labels = cases["label"].to_numpy()
        columns = (
            encoding.apply(features)
            if encoding
            else list(np.asfortranarray(features).T)
        )
        row_bytes = np.hstack(
            [
                values.view(np.uint8).reshape(len(labels), -1)
                for values in [*columns, labels]
            ]
        )
        _, first_indices, row_indices = np.unique(
            row_bytes.view(f"V{row_bytes.shape[1]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        case_metadata = [
            cases[name].to_numpy() for name in ("part", "weight", "key_hash")
        ]
        deduped_features = np.stack([values[first_indices] for values in columns])
        return cls(
            number,
            deduped_features,
            labels[first_indices],
            row_indices.astype(np.int32),
            *case_metadata,
            cases["case"].combine_chunks(),
        )

    def rows(self, parts: Iterable[int], view: FeatureView) -> TrainingRows:
        """Return the training rows for ``parts``. If they exceed 75% of the block, keep the rest with weight 0."""
        case_indices = np.flatnonzero(np.isin(self.part, list(parts), kind="sort"))
        row_indices = self.row[case_indices]
        selected_rows = slice(None)
        weights = np.bincount(
            row_indices, self.weight[case_indices], len(self.y)
        ).astype(float)
        if 4 * np.count_nonzero(weights) <= 3 * len(weights):
            selected_rows, row_indices = np.unique(row_indices, return_inverse=True)
        sampler = RowSampler(
            self.key_hash[case_indices],
            self.weight[case_indices],
            row_indices,
            len(weights[selected_rows]),
        )
        return TrainingRows(
            self.number,
            view.matrix(self.columns, selected_rows),
            self.y[selected_rows],
            weights[selected_rows],
            sampler,
        )

    def scores(
        self, job: int, fit: FitSpec, model: Model, view: FeatureView
    ) -> pa.RecordBatch:
        """Return the model's predictions for the cases whose part is in ``fit.score``."""
        case_indices = np.flatnonzero(np.isin(self.part, list(fit.score)))
        unique_rows, inverse_indices = np.unique(
            self.row[case_indices], return_inverse=True
        )
        scores = (
            model.predict(view.matrix(self.columns, unique_rows))[inverse_indices]
            if len(case_indices)
            else np.empty((0, 1))
        )
        columns = {
            "job": np.full(len(case_indices), job, dtype=np.int32),
            "case": self.case.take(case_indices),
            "part": self.part[case_indices],
            "label": self.y[self.row[case_indices]],
            "weight": self.weight[case_indices],
            "scores": to_lists(scores.astype(float)),
            "note": pa.nulls(len(case_indices), pa.binary()),
        }
        return pa.record_batch(columns)


@dataclass(frozen=True)
class BlockTable:
    """A checkpointed table with one ``block`` and its ``number`` per row. The first ``labelled`` are for training.

    Pooled cases are hash-partitioned by their features, which co-locates duplicates. Unpooled cases are partitioned
    by key to avoid skew, since any number of them may have identical features.
    """

    table: DataFrame
    labelled: int
    labelled_cases: int
    tasks: int
    size_in_bytes: int
    views: Mapping[frozenset[int], FeatureView]
    score_schema: str

    @classmethod
    def pack(
        cls, cases: Cases, max_bins: int | None, fits: Iterable[FitSpec]
    ) -> BlockTable:
        """Pack the cases into blocks shared by all fits.

        If ``max_bins`` is set, each fit's bin thresholds are computed from its own training parts.
        """
        if not cases.labelled:
            raise ValueError("there are no labelled rows to learn from")
        spark = cases.table.sparkSession
        ship_package(spark)
        training_sets = list(dict.fromkeys(frozenset(fit.train) for fit in fits))
        binnings = (
            Binning.fit(cases, max_bins, training_sets)
            if max_bins
            else [None] * len(training_sets)
        )
        encoding = SharedBinEncoding(binnings) if max_bins else None
        views = {
            parts: FeatureView.of(
                FeatureSpace(len(cases.names), cases.classes, binning), encoding
            )
            for parts, binning in zip(training_sets, binnings)
        }
        cases_per_block = min(
            values_per_block(spark) / len(cases.names), _MAX_CASES_PER_BLOCK
        )
        num_labelled_blocks = math.ceil(cases.labelled / cases_per_block)
        num_unlabelled_blocks = math.ceil(
            (cases.count - cases.labelled) / cases_per_block
        )

        def pack_block(key: tuple, table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "number": key,
                    "block": [pickle.dumps(Block.of(key[0].as_py(), table, encoding))],
                }
            )

        partition_hash = xxhash64("features" if cases.pooled else "case")
        number = when(
            col("part") != UNLABELLED, pmod(partition_hash, lit(num_labelled_blocks))
        )
        number = number.otherwise(
            num_labelled_blocks + pmod(partition_hash, lit(num_unlabelled_blocks or 1))
        ).cast("int")
        num_partitions = min(
            num_labelled_blocks + num_unlabelled_blocks,
            max(
                spark.sparkContext.defaultParallelism,
                num_labelled_blocks // _BLOCKS_PER_TASK,
            ),
        )
        partitioned_df = cases.table.withColumn("number", number).repartitionById(
            num_partitions, "number"
        )
        partitioned_df = partitioned_df.withColumn("key_hash", xxhash64("case", "part"))
        blocks_df = checkpoint(
            partitioned_df.groupBy("number").applyInArrow(
                pack_block, "number int, block binary"
            )
        )
        size_in_bytes = blocks_df.select(F.sum(octet_length("block"))).first()[0]
        case_type = dict(cases.table.dtypes)["case"]
        schema = f"job int, case {case_type}, part int, label int, weight bigint, scores array<double>, note binary"
        return cls(
            blocks_df,
            num_labelled_blocks,
            cases.labelled,
            num_partitions,
            size_in_bytes,
            views,
            schema,
        )

    def view(self, fit: FitSpec) -> FeatureView:
        return self.views[frozenset(fit.train)]

    @property
    def for_training(self) -> DataFrame:
        return self.table.filter(col("number") < self.labelled)


def deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Yield each deserialized block together with its source row."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield pickle.loads(batch["block"][row_index].as_buffer()), batch.slice(
                row_index, 1
            )
