"""Deduplicate long exact substrings across a corpus (Lee et al. 2022) with a distributed suffix sort.

Suffixes are range-partitioned on their leading bytes using sampled boundaries. Each range is sorted in one task,
together with the last window of the previous range, so that duplicates are also found across the boundary. Boundaries
use a window's position in the corpus as the final tie-breaker, so even a very frequent string spans many ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from foldwright.llm.batches import binary_array, buffers
from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.llm.suffixes import SPAN_DTYPE, SuffixOps, as_byte_strings, hash_rows
from foldwright.llm.text import (
    merge_columns,
    bind,
    document_key,
    alias_columns,
    text_or_empty,
)
from foldwright.operators.frames import union_all
from foldwright.workspace import ship_package

_SAMPLES_PER_BUCKET = 64
_POOLED_BYTES = 16 << 20
_TIES_PER_BATCH = 1000
_SPANS_SCHEMA = "doc bigint, variant bigint, start bigint, end bigint"


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    bucket_bytes: int = 4 << 20,
    most_buckets: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are UTF-8, null is treated as empty, and matches never cross documents. Earlier means a smaller ``doc_id`` or,
    in the same document, a smaller offset; see :func:`document_key` for null and duplicate ids. The result is exact.

    Adds ``removed_spans``, the maximal removed ranges as (start, end) byte offsets; ``kept_bytes``, the remaining bytes;
    and ``kept_text``, the same without partial UTF-8 characters at span boundaries, or null if the text is null.
    Existing columns with these names are overwritten. Texts are never truncated, and empty input returns no rows.

    Each task sorts the suffixes of about ``bucket_bytes`` of text, using roughly twenty times that much memory. At most
    ``most_buckets`` boundaries are broadcast; a corpus that needs more is sorted in several passes.
    """
    content = text_or_empty().cast("binary")
    texts = documents.select(
        *alias_columns(document_key()), lit(0).alias("start"), content.alias("bytes")
    )
    texts = texts.filter(length("bytes") >= min_bytes)
    ship_package(documents.sparkSession)

    total_bytes = texts.select(F.sum(length("bytes"))).first()[0] or 1
    num_passes = math.ceil(total_bytes / bucket_bytes / most_buckets)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        most_buckets,
        max(parallelism, math.ceil(total_bytes / bucket_bytes / num_passes)),
    )
    with ScratchSpace() as scratch:
        spans_per_pass = (
            _SuffixSortPass(SuffixOps(min_bytes), index, num_passes).spans(
                texts, total_bytes, num_buckets
            )
            for index in range(num_passes)
        )
        removals = MaterializedTable.of(
            _merge_spans(
                union_all(scratch.store(spans).frame for spans in spans_per_pass)
            )
        )

    joined, removal = removals.lookup(documents, document_key(), hot_keys=False)
    spans = coalesce(removal["spans"], array())
    kept_bytes = _remove_spans(content, spans, whole_characters=False).cast("binary")
    kept_text = when(~removal.exists, col("text")).otherwise(
        _remove_spans(content, spans, whole_characters=True)
    )
    return joined.select(
        *merge_columns(
            documents, removed_spans=spans, kept_bytes=kept_bytes, kept_text=kept_text
        )
    )


@dataclass(frozen=True)
class _SuffixSortPass:
    """One sort pass over the suffixes whose leading bytes hash to ``number``. Equal windows share leading bytes."""

    layout: SuffixOps
    number: int
    sweeps: int

    def spans(self, texts: DataFrame, total_bytes: int, num_buckets: int) -> DataFrame:
        layout = self.layout
        broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(
            self._splitters(texts, total_bytes, num_buckets)
        )

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in self._suffixes(batches):
                yield broadcast_boundaries.value.parcels(*layout.pool(suffixes))

        def find_duplicate_spans(bucket_key: tuple, blocks: pa.Table) -> pa.Table:
            decompressed = (
                zstandard.decompress(block.as_buffer()) for block in blocks["suffixes"]
            )
            suffixes = np.frombuffer(
                b"".join(
                    [
                        *decompressed,
                        broadcast_boundaries.value.before(bucket_key[0].as_py()),
                    ]
                ),
                layout.dtype,
            )
            spans = np.frombuffer(
                b"".join(
                    [layout.repeats(suffixes).tobytes(), *blocks["spans"].to_pylist()]
                ),
                SPAN_DTYPE,
            )
            return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})

        blocks = texts.mapInArrow(
            partition_suffixes, "bucket int, suffixes binary, spans binary"
        )
        return (
            blocks.repartition(num_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(find_duplicate_spans, _SPANS_SCHEMA)
        )

    def _suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield a partition's suffixes for this pass, in chunks of bounded size."""
        buffer = bytearray()
        for batch in batches:
            positions = {
                name: batch[name].to_numpy() for name in ("doc", "variant", "start")
            }
            for suffixes in self.layout.of(*buffers(batch["bytes"]), **positions):
                is_in_pass = (
                    hash_rows(self.layout.leads(suffixes)) % self.sweeps == self.number
                )
                buffer += suffixes.compress(is_in_pass).tobytes()
                if len(buffer) >= _POOLED_BYTES:
                    yield np.frombuffer(buffer, self.layout.dtype)
                    buffer = bytearray()
        if buffer:
            yield np.frombuffer(buffer, self.layout.dtype)

    def _splitters(
        self, texts: DataFrame, total_bytes: int, num_buckets: int
    ) -> _BucketBoundaries:
        """Compute bucket boundaries: sample windows at a fixed stride, sort them and take the last of each range."""
        layout = self.layout
        stride = max(
            1, total_bytes // (self.sweeps * num_buckets * _SAMPLES_PER_BUCKET)
        )
        first = pmod(xxhash64("doc", "variant"), lit(stride))
        last = length("bytes") - layout.length
        starts = texts.withColumn(
            "start", explode(when(first <= last, sequence(first, last, lit(stride))))
        )
        window = substring("bytes", col("start").cast("int") + 1, lit(layout.length))

        def add_sort_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in self._suffixes(batches):
                keys = layout.window_keys(suffixes, suffixes["near"])
                yield pa.record_batch(
                    {
                        "key": _to_binary_records(keys),
                        "suffix": _to_binary_records(suffixes),
                    }
                )

        with ScratchSpace() as scratch:
            sample = scratch.store(
                starts.withColumn("bytes", window).mapInArrow(
                    add_sort_keys, "key binary, suffix binary"
                )
            )
            ranges = sample.frame.repartitionByRange(num_buckets, "key").groupBy(
                spark_partition_id()
            )
            upper_bounds = (
                ranges.agg(F.max(struct("key", "suffix")).alias("last"))
                .select("last.*")
                .collect()
            )
        return _BucketBoundaries(
            layout,
            np.frombuffer(
                b"".join(suffix for _, suffix in sorted(upper_bounds)[:-1]),
                layout.dtype,
            ),
        )


class _BucketBoundaries:
    """Range partition boundaries, as corpus windows in ascending order. Window i is the last window of bucket i."""

    def __init__(self, layout: SuffixOps, windows: np.ndarray):
        self._layout, self._windows = layout, windows
        self._leads = as_byte_strings(layout.leads(windows))
        self._keys = layout.window_keys(windows, windows["near"])

    def before(self, bucket: int) -> bytes:
        """Return the last window of the previous bucket, or empty bytes if there is none."""
        return self._windows[max(0, bucket - 1) : bucket].tobytes()

    def parcels(self, suffixes: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
        """Return one row of compressed suffixes per bucket. Spans already found are spread evenly across the rows."""
        prefixes = as_byte_strings(self._layout.leads(suffixes))
        buckets = np.searchsorted(self._leads, prefixes)
        is_tied = buckets < np.searchsorted(self._leads, prefixes, "right")
        tied = suffixes.compress(is_tied)
        resolved_ties = [
            self._divide(tied[start : start + _TIES_PER_BATCH])
            for start in range(0, len(tied), _TIES_PER_BATCH)
        ]
        suffixes, buckets = map(
            np.concatenate,
            zip((suffixes.compress(~is_tied), buckets[~is_tied]), *resolved_ties),
        )

        order = np.argsort(buckets, kind="stable")
        bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {
            "bucket": bucket_ids.astype(np.int32),
            "suffixes": [
                compressor.compress(suffixes.take(rows).tobytes())
                for rows in np.split(order, bucket_starts[1:])
            ],
            "spans": [
                chunk.tobytes() for chunk in np.array_split(spans, len(bucket_ids))
            ],
        }
        return pa.record_batch(columns)

    def _divide(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split suffixes that share a boundary's leading bytes into runs of windows that belong to the same bucket."""
        all_offsets = np.arange(self._layout.reach + 1)
        rows, offsets = np.nonzero(
            (suffixes["near"][:, None] <= all_offsets)
            & (all_offsets <= suffixes["far"][:, None])
        )
        buckets = np.searchsorted(
            self._keys, self._layout.window_keys(suffixes.take(rows), offsets)
        )
        is_run_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(buckets, prepend=-1) != 0
        )
        first_offsets = offsets[is_run_start]
        last_offsets = offsets[np.roll(is_run_start, -1)]
        return (
            self._layout.narrow(
                suffixes.take(rows[is_run_start]), first_offsets, last_offsets
            ),
            buckets[is_run_start],
        )


def _to_binary_records(values: np.ndarray) -> pa.Array:
    return binary_array(
        values.view(np.uint8), np.arange(len(values) + 1) * values.itemsize
    ).cast(pa.binary())


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return them as a sorted array per document."""
    window_spec = Window.partitionBy("doc", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", when(prev_max_end >= col("start"), None).otherwise(col("start"))
    )
    runs = with_run_starts.withColumn("run", F.max("opens").over(window_spec)).groupBy(
        "doc", "variant", "run"
    )
    merged = runs.agg(
        struct(col("run").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("doc", "variant").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the spans into one string."""

    def concat_gaps(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            positions = [offset + direction * step for step in range(4)]
            continuation_flags = [
                substring(data, pos + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in positions
            ]
            return coalesce(
                *[
                    when(~is_continuation, pos)
                    for pos, is_continuation in zip(positions, continuation_flags)
                ],
                offset,
            )

        def extract_gap(start: Column, end: Column) -> Column:
            start = start.cast("int")
            end = coalesce(end, length(data)).cast("int")
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                end = align_to_char_boundary(end, -1)
            return substring(data, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        return concat_ws(
            "", zip_with(array_prepend(spans["end"], 0), spans["start"], extract_gap)
        )

    return bind(content, concat_gaps)
