"""Run many fits of summation-form learners on a block table.

One of two execution strategies is chosen from the table's measured size, much like a join strategy. Both produce the
same models: cut points and random draws depend only on a fit's own cases, not on how they are partitioned.

* Shared passes (data-parallel) work at any size. Blocks stay in their partitions. Each Spark job executes the pending
  request of as many fits as a byte budget allows, and only the sums, or their finalized results, are collected.
* A table within ``spark.foldwright.smallTableBytes`` takes less time to scan than a job takes to start, and a
  tuning grid needs hundreds of thousands of scans. The fits therefore run task-parallel: they are assigned
  round-robin to partitions (lanes), and the table is replicated to each one. Callers that need few scans can
  disable this with ``may_copy=False``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from foldwright.arrow import (
    RESULTS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    add_up,
    reduce_and_finalize,
    build_results_batch,
    build_partial_sums_batch,
)
from foldwright.learning.blocks import (
    Block,
    BlockTable,
    FeatureView,
    deserialize_blocks,
)
from foldwright.learning.cases import FitSpec
from foldwright.learning.learners import (
    MarginUpdateRequest,
    Response,
    Model,
    TrainingRows,
    SummationLearner,
    SumRequest,
    MultiSumRequest,
    TrainingGenerator,
)
from foldwright.operators.frames import union_all
from foldwright.session import small_table_bytes
from foldwright.workspace import (
    ScratchFolder,
    checkpoint,
    run_concurrently,
    rebind_with_settings,
)

_MARGIN_CHECKPOINT_INTERVAL = 12
_BYTES_PER_PASS = 256 << 20
# Sums up to this size, across all tasks of a pass, are finalized on the driver because a shuffle is not worth it.
_BYTES_COLLECTED = 128 << 10
_BYTES_PER_JOB = 2 << 20
_NODES_PER_WAVE = 5_000_000
_LANES_PER_CORE = 3
# A pass sends a few large rows to Python, so adaptive re-planning or codegen would take longer than the pass itself.
_TRAINING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

ModelSummarizer = Callable[[Model], Any]


class TrainingJob(NamedTuple):
    learner: SummationLearner
    fit: FitSpec


def run_jobs(
    blocks: BlockTable,
    jobs: Sequence[TrainingJob],
    note: ModelSummarizer | None = None,
    may_copy: bool = True,
) -> tuple[DataFrame, dict[int, Any]]:
    """Train and score every job. Return the scores and the model summaries from ``note``, keyed by ``job`` index."""
    if may_copy and blocks.size_in_bytes <= small_table_bytes(
        blocks.table.sparkSession
    ):
        return _run_side_by_side(blocks, jobs, note)
    score_dfs, summaries = [], {}
    with _TrainingTable(blocks) as table:
        for wave in _split_into_waves(jobs, blocks.labelled_cases):
            models = _train_in_shared_passes(table, wave)
            score_dfs.append(_score(blocks, wave, models))
            summaries |= {
                job_id: note(model) for job_id, model in models.items() if note
            }
            models.clear()
    return union_all(score_dfs).drop("note"), summaries


def _split_into_waves(
    jobs: Sequence[TrainingJob], num_cases: int
) -> Iterator[dict[int, TrainingJob]]:
    """Yield batches of consecutive jobs, sized by each learner's ``fits_per_pass`` and estimated node count."""
    wave, load = {}, 0.0
    for job_id, job in enumerate(jobs):
        wave[job_id] = job
        load += max(
            1 / job.learner.fits_per_pass,
            job.learner.nodes(num_cases) / _NODES_PER_WAVE,
        )
        if load > 0.999 or job_id == len(jobs) - 1:
            yield wave
            wave, load = {}, 0.0


class _MarginState(NamedTuple):
    """State for rebuilding each fit's rows in a task, by replaying updates on top of the checkpointed margins.

    The fits' training parts and cut points scale with the number of bins rather than rows, and are broadcast only once.
    """

    fits: Broadcast[Mapping[int, tuple[Collection[int], FeatureView]]]
    additions: Mapping[int, list[MarginUpdateRequest]]

    def only(self, job_ids: Collection[int]) -> _MarginState:
        return self._replace(
            additions={job_id: self.additions[job_id] for job_id in job_ids}
        )

    def restore(
        self, block: Block, record: pa.RecordBatch
    ) -> Iterator[tuple[int, TrainingRows]]:
        saved_margins = (
            pickle.loads(record["margins"][0].as_buffer())
            if "margins" in record.column_names
            else {}
        )
        for job_id, updates in self.additions.items():
            rows = block.rows(*self.fits.value[job_id])
            rows.margin = saved_margins.get(job_id, 0.0)
            for update in updates:
                rows.margin = rows.margin + update.of(rows)
            yield job_id, rows


class _TrainingTable(AbstractContextManager):
    """Cached training blocks, joined with their latest margin checkpoint.

    Only margins are ever written. Both tables are co-partitioned by block number, so the join needs no shuffle, and
    a lost partition of either is recomputed from the shared folder.
    """

    def __init__(self, blocks: BlockTable):
        self.blocks = blocks
        self.tasks = min(blocks.tasks, blocks.labelled)
        self._features = self._cached(
            rebind_with_settings(blocks.for_training, _TRAINING_CONF)
        )
        self._margins: DataFrame | None = None
        self._folder: ScratchFolder | None = None
        self.frame = self._features

    def save(self, margins: _MarginState) -> None:
        folder = ScratchFolder(self._features.sparkSession, "margins")
        margins_df = folder.store(
            _compute_current_margins(self.frame, margins), large_rows=True
        )
        self.forget_margins()
        self._margins, self._folder = self._cached(margins_df), folder
        self.frame = self._features.join(self._margins.hint("merge"), "number")

    def forget_margins(self) -> None:
        if self._folder:
            self._margins.unpersist()
            self._folder.discard()
        self._margins, self._folder, self.frame = None, None, self._features

    def __exit__(self, *exc_info: object) -> None:
        self.forget_margins()
        self._features.unpersist()

    def _cached(self, table: DataFrame) -> DataFrame:
        cached_df = (
            table.repartitionById(self.tasks, "number")
            .sortWithinPartitions("number")
            .persist()
        )
        # The planner only sees a cache's partitioning and sort order once it is materialized.
        cached_df.count()
        return cached_df


def _train_in_shared_passes(
    table: _TrainingTable, jobs: Mapping[int, TrainingJob]
) -> dict[int, Model]:
    """Train all fits in lockstep. Tasks are stateless, so a failed task can simply be retried."""
    blocks = table.blocks
    trainers = {
        job_id: job.learner.train(blocks.view(job.fit).space._replace(remote=True))
        for job_id, job in jobs.items()
    }
    fits = {
        job_id: (
            job.fit.train,
            blocks.view(job.fit).limited_to(job.learner.features_read()),
        )
        for job_id, job in jobs.items()
    }
    margins = _MarginState(
        blocks.table.sparkSession.sparkContext.broadcast(fits),
        {job_id: [] for job_id in jobs},
    )
    responses = dict.fromkeys(jobs)
    pending = {}
    models = {}
    while responses:
        for job_id, response in responses.items():
            # From one level of a tree to the next, the sums can at most double in size.
            estimated_bytes = 2 * _get_response_bytes(response)
            try:
                while isinstance(
                    request := trainers[job_id].send(response), MarginUpdateRequest
                ):
                    margins.additions[job_id].append(request)
                    response = None
                pending[job_id] = request, max(
                    estimated_bytes,
                    sum(sum_request.size for sum_request in _get_sum_requests(request)),
                )
            except StopIteration as stop:
                models[job_id] = stop.value
                del margins.additions[job_id]
        if any(
            len(updates) >= _MARGIN_CHECKPOINT_INTERVAL
            for updates in margins.additions.values()
        ):
            table.save(margins)
            margins = margins._replace(
                additions={job_id: [] for job_id in margins.additions}
            )
        responses = _execute_requests(
            table, margins, *_select_requests_for_pass(pending)
        )
    table.forget_margins()
    margins.fits.destroy()
    return models


def _get_sum_requests(request: SumRequest | MultiSumRequest) -> Sequence[SumRequest]:
    return request.each if isinstance(request, MultiSumRequest) else [request]


def _get_response_bytes(answer: Response) -> int:
    return (
        answer.nbytes
        if isinstance(answer, np.ndarray | np.generic)
        else sum(map(_get_response_bytes, answer or ()))
    )


def _select_requests_for_pass(
    pending: dict[int, tuple[SumRequest | MultiSumRequest, int]],
) -> tuple[dict[int, SumRequest | MultiSumRequest], int]:
    """Dequeue the requests for one pass and return them with the estimated size of their sums in bytes.

    Earlier fits take priority, so later ones are deferred while their state is still small.
    """
    requests, total_bytes = {}, 0
    for job_id, (request, size) in sorted(pending.items()):
        if requests and total_bytes + size > _BYTES_PER_PASS:
            break
        requests[job_id], total_bytes = request, total_bytes + size
        del pending[job_id]
    return requests, total_bytes


def _execute_requests(
    table: _TrainingTable,
    margins: _MarginState,
    requests: Mapping[int, SumRequest | MultiSumRequest],
    size: int,
) -> dict[int, Response]:
    """Execute the requests in one pass, or in concurrent passes if they are large and one would leave cores idle."""
    spark = table.frame.sparkSession
    job_ids = list(requests)
    num_passes = min(
        len(job_ids),
        spark.sparkContext.defaultParallelism // table.tasks,
        size // _BYTES_PER_JOB,
    )
    if num_passes <= 1:
        return (
            _run_pass(table, margins.only(requests), requests, size) if requests else {}
        )
    request_groups = [
        {job_id: requests[job_id] for job_id in job_ids[offset::num_passes]}
        for offset in range(num_passes)
    ]
    passes = [
        partial(_run_pass, table, margins.only(group), group, size // num_passes)
        for group in request_groups
    ]
    return {
        job_id: response
        for responses in run_concurrently(spark, *passes)
        for job_id, response in responses.items()
    }


def _run_pass(
    table: _TrainingTable,
    margins: _MarginState,
    requests: Mapping[int, SumRequest | MultiSumRequest],
    size: int,
) -> dict[int, Response]:
    """Execute the requests of several fits in one Spark job, giving each sum a unique aggregation key."""
    keyed_requests, num_keys = {}, 0
    for job_id, request in requests.items():
        keyed_requests[job_id] = dict(enumerate(_get_sum_requests(request), num_keys))
        num_keys += len(keyed_requests[job_id])
    finalizers = {
        key: (job_id, sum_request.then)
        for job_id, job_requests in keyed_requests.items()
        for key, sum_request in job_requests.items()
        if sum_request.then
    }
    finalize = partial(_finalize_sum, margins.fits, finalizers)
    num_blocks = table.blocks.labelled
    if not finalizers or table.tasks * size <= _BYTES_COLLECTED:
        sums = add_up(
            _compute_partial_sums(table.frame, margins, keyed_requests),
            num_blocks,
            size,
        )
        sums = {key: finalize(key, total) for key, total in sums.items()}
    elif table.tasks == 1:
        sums = add_up(
            _compute_partial_sums(table.frame, margins, keyed_requests, finalize)
        )
    else:
        partial_sums_df = _compute_partial_sums(table.frame, margins, keyed_requests)
        sums = add_up(
            reduce_and_finalize(
                partial_sums_df, num_blocks, size, finalize, min(num_keys, table.tasks)
            )
        )
    results_by_job = {
        job_id: [sums[key] for key in keys] for job_id, keys in keyed_requests.items()
    }
    return {
        job_id: results if isinstance(requests[job_id], MultiSumRequest) else results[0]
        for job_id, results in results_by_job.items()
    }


def _finalize_sum(
    fits: Broadcast,
    thens: Mapping[int, tuple[int, Callable]],
    key: int,
    total: np.ndarray,
) -> Response:
    if key not in thens:
        return total
    job_id, finalize = thens[key]
    return finalize(total, fits.value[job_id][1].space)


def _compute_partial_sums(
    table: DataFrame,
    margins: _MarginState,
    keyed_requests: Mapping[int, Mapping[int, SumRequest]],
    finalize: Callable | None = None,
) -> DataFrame:
    """Compute per-partition sums. If one partition holds all blocks, ``finalize`` can be applied in the same task."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for block, record in deserialize_blocks(batches):
            for job_id, rows in margins.restore(block, record):
                for key, sum_request in keyed_requests[job_id].items():
                    sums[key] = sums.get(key, 0) + sum_request.of(rows)
        if finalize:
            yield build_results_batch(
                {key: finalize(key, sums.pop(key)) for key in list(sums)}
            )
        elif sums:
            yield build_partial_sums_batch(block.number, sums)

    return table.mapInArrow(
        aggregate_partition, RESULTS_SCHEMA if finalize else PARTIAL_SUMS_SCHEMA
    )


def _compute_current_margins(table: DataFrame, margins: _MarginState) -> DataFrame:
    def update_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, record in deserialize_blocks(batches):
            current_margins = {
                job_id: rows.margin for job_id, rows in margins.restore(block, record)
            }
            yield pa.record_batch(
                {"number": record["number"], "margins": [pickle.dumps(current_margins)]}
            )

    return table.mapInArrow(update_margins, "number int, margins binary")


def _score(
    blocks: BlockTable, jobs: Mapping[int, TrainingJob], models: Mapping[int, Model]
) -> DataFrame:
    views = {job_id: blocks.view(job.fit) for job_id, job in jobs.items()}

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in deserialize_blocks(batches):
            yield from (
                block.scores(job_id, job.fit, models[job_id], views[job_id])
                for job_id, job in jobs.items()
            )

    return checkpoint(blocks.table.mapInArrow(score_partition, blocks.score_schema))


def _run_side_by_side(
    blocks: BlockTable, jobs: Sequence[TrainingJob], note: ModelSummarizer | None
) -> tuple[DataFrame, dict[int, Any]]:
    num_lanes = min(
        len(jobs),
        _LANES_PER_CORE * blocks.table.sparkSession.sparkContext.defaultParallelism,
    )
    views = [blocks.view(job.fit) for job in jobs]
    num_labelled_blocks = blocks.labelled

    def train_and_score_lane(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        local_blocks = sorted(
            (block for block, _ in deserialize_blocks(batches)),
            key=lambda block: block.number,
        )
        for job_id in range(key[0].as_py(), len(jobs), num_lanes):
            (learner, fit), view = jobs[job_id], views[job_id]
            rows = [
                block.rows(fit.train, view)
                for block in local_blocks
                if block.number < num_labelled_blocks
            ]
            model = train_locally(learner.train(view.space), rows)
            for block in local_blocks:
                scores = block.scores(job_id, fit, model, view)
                yield scores
            if note:
                summary_row = {"job": job_id, "note": cloudpickle.dumps(note(model))}
                yield pa.RecordBatch.from_pylist([summary_row], scores.schema)

    replicated_df = blocks.table.withColumn(
        "lane", explode(sequence(lit(0), lit(num_lanes - 1)))
    )
    grouped_by_lane = replicated_df.repartitionById(num_lanes, "lane").groupBy("lane")
    results_df = checkpoint(
        grouped_by_lane.applyInArrow(train_and_score_lane, blocks.score_schema)
    )
    summary_rows = (
        results_df.filter("note IS NOT NULL").select("job", "note").collect()
        if note
        else []
    )
    return results_df.filter("note IS NULL").drop("note"), {
        job_id: pickle.loads(payload) for job_id, payload in summary_rows
    }


def train_locally(trainer: TrainingGenerator, blocks: Sequence[TrainingRows]) -> Model:
    """Run a training generator to completion, executing its requests against in-memory blocks."""

    def sum_over_blocks(total: SumRequest) -> np.ndarray:
        return sum(map(total.of, blocks[1:]), total.of(blocks[0]))

    response = None
    try:
        while True:
            request, response = trainer.send(response), None
            if isinstance(request, SumRequest):
                response = sum_over_blocks(request)
            elif isinstance(request, MultiSumRequest):
                response = list(map(sum_over_blocks, request.each))
            else:
                for rows in blocks:
                    rows.margin = rows.margin + request.of(rows)
    except StopIteration as stop:
        return stop.value
