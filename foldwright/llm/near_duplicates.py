"""Find near-duplicate documents with bottom-k sketches (Broder 1997), and verify them on the full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from foldwright.llm.batches import list_array, sizes_to_offsets, iter_slices
from foldwright.llm.linking import JaccardVerifier, link, drop_singleton_buckets
from foldwright.llm.stored import (
    LookupColumns,
    ScratchSpace,
    MaterializedTable,
    temp_column_name,
)
from foldwright.llm.text import merge_columns, text_or_empty
from foldwright.workspace import ship_package

_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    risk: float = 1e-6,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Text with fewer words than a shingle has one
    shingle; null text or text without words has none and is never linked. Two documents are linked if the Jaccard
    similarity of their shingle sets meets the threshold. Every link is verified exactly; ``risk`` is the sketches'
    false negative probability for a pair right at the threshold.

    Every row is returned, and ``kept`` is true if its id equals ``component_id``. Duplicate rows get the same result.
    ``component_id`` is null only if all ids in the component are null. Texts are compared without truncation, empty
    input returns no rows, and existing columns with the same names as the added ones are overwritten.
    """
    joined, group = _join_duplicate_groups(
        documents, shingle_words, threshold, sketch_size, risk
    )
    component_id = when(~group.exists, col("doc_id")).otherwise(group["component_id"])
    n_shingles = coalesce(group["size"], lit(0))
    is_canonical = col("doc_id").eqNullSafe(component_id)
    return joined.select(
        *merge_columns(
            documents,
            n_shingles=n_shingles,
            component_id=component_id,
            kept=is_canonical,
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    risk: float = 1e-6,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, even with duplicate rows or ids."""
    joined, group = _join_duplicate_groups(
        documents, shingle_words, threshold, sketch_size, risk
    )
    columns = merge_columns(documents)
    component_col = temp_column_name()
    singletons = joined.filter(~group.exists | (group["rows"] == 1))
    canonical = joined.filter(
        (group["rows"] > 1)
        & group["is_first"]
        & col("doc_id").eqNullSafe(group["component_id"])
    )
    canonical = canonical.select(
        *columns, group["component"].alias(component_col)
    ).dropDuplicates([component_col])
    return singletons.select(*columns).union(canonical.drop(component_col))


def _join_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    sketch_size: int,
    risk: float,
) -> tuple[DataFrame, LookupColumns]:
    """Left-join documents to their duplicate group metadata. Documents without shingles have no match."""
    ship_package(documents.sparkSession)
    join_key = {"digest": unhex(sha2(text_or_empty(), 256))}
    cutoff = compute_estimate_cutoff(threshold, sketch_size, risk)
    with ScratchSpace() as scratch:
        sketches = scratch.store(
            _compute_distinct_sketches(
                documents, join_key["digest"], shingle_words, sketch_size
            )
        )
        inverted_index = scratch.store(
            _build_inverted_index(sketches.frame, cutoff, scratch)
        )
        postings = scratch.store(drop_singleton_buckets(inverted_index.frame, scratch))

        overlapping = sketches.frame.join(
            postings.frame.select("node").distinct(), "node", "left_semi"
        )
        candidates = scratch.store(overlapping.select("node", "digest", "sketch"))
        joined, candidate = candidates.lookup(documents.select("text"), join_key)
        candidate_texts = joined.filter(candidate.exists).select(
            candidate["node"].alias("node"), "text"
        )
        jaccard = _WordJaccard(
            threshold, shingle_words, candidates, sketch_size, cutoff
        )
        components = link(
            postings,
            scratch.store(candidate_texts.dropDuplicates(["node"])),
            jaccard,
            scratch,
        )

        with_components = components.find(sketches.frame.drop("sketch"))
        first_node = min_by("node", struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        component_stats = with_components.groupBy("component").agg(
            F.min("doc_id").alias("id"), F.sum("rows").alias("rows"), first_node
        )
        joined, stats = scratch.store(component_stats).lookup(
            with_components, {"component": "component"}
        )
        is_first = (stats["first"] == col("node")).alias("is_first")
        metadata_cols = [
            stats["id"].alias("component_id"),
            stats["rows"].alias("rows"),
            is_first,
        ]
        groups = MaterializedTable.of(
            joined.select("digest", "size", "component", *metadata_cols)
        )
    return groups.lookup(documents, join_key)


def _compute_distinct_sketches(
    documents: DataFrame, digest: Column, shingle_words: int, sketch_size: int
) -> DataFrame:
    """Return a sketch and node id per distinct text with shingles. Exact duplicates are combined before the shuffle."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                hashes = compute_shingle_hashes(batch["text"][rows], shingle_words)
                with_size = (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("size", hashes.value_lengths().cast(pa.int64()))
                )
                yield with_size.append_column(
                    "sketch", pc.list_slice(hashes, 0, sketch_size)
                )

    texts = documents.select(
        col("doc_id").cast("bigint"),
        digest.alias("digest"),
        text_or_empty().alias("text"),
    )
    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, digest binary, size bigint, sketch array<bigint>",
    )
    by_digest = sketches.filter("size > 0").groupBy("digest", "size", "sketch")
    distinct_sketches = by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    return distinct_sketches.withColumn("node", monotonically_increasing_id())


def _build_inverted_index(
    sketches: DataFrame, cutoff: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Index each text by its rarest sketch values (prefix filtering).

    A pair whose estimated similarity meets the cutoff shares at least that fraction of each sketch, so one of the
    shared values is in the prefix. Boilerplate values are the most frequent and are indexed only for texts that
    contain little else.
    """
    with_size = sketches.select("node", "sketch", size("sketch").alias("retained"))
    shared = drop_singleton_buckets(
        with_size.select("node", "retained", explode("sketch").alias("bucket")), scratch
    )
    by_rarity = sort_array(collect_list(struct("members", "bucket")))["bucket"].alias(
        "values"
    )
    texts = shared.groupBy("node", "retained").agg(
        by_rarity, F.sum(log("members")).alias("priority")
    )
    min_overlap = ceil(col("retained") * cutoff.numerator / cutoff.denominator).cast(
        "int"
    )
    prefix = F.slice("values", 1, greatest(size("values") - min_overlap + 1, lit(0)))
    return texts.select("node", "priority", explode(prefix).alias("bucket"))


class _WordJaccard(JaccardVerifier):
    def __init__(
        self,
        threshold: float,
        width: int,
        sketches: MaterializedTable,
        sketch_size: int,
        cutoff: Fraction,
    ):
        super().__init__(threshold)
        self.width = width
        self.sketches = sketches
        self.sketch_size = sketch_size
        self.cutoff = cutoff

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by estimated similarity: the fraction of the union's sketch that appears in both sketches."""
        pairs, left = self.sketches.lookup(pairs, {"node": "left"})
        pairs, right = self.sketches.lookup(pairs, {"node": "right"}, hot_keys=False)
        union_sketch = F.slice(
            sort_array(array_union(left["sketch"], right["sketch"])),
            1,
            self.sketch_size,
        )
        intersection = array_intersect(
            union_sketch, array_intersect(left["sketch"], right["sketch"])
        )
        numer, denom = self.cutoff.as_integer_ratio()
        return pairs.filter(
            size(intersection) * denom >= size(union_sketch) * numer
        ).select("left", "right")

    def shingles(self, text: Column) -> Column:
        width = self.width

        @arrow_udf("array<bigint>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_shingle_hashes(texts[rows], width)
                    for rows in iter_slices(texts, _SLICE_BYTES)
                ]
            )

        return hash_shingles(text)

    def overlap(self, left: Column, right: Column) -> Column:
        width = self.width

        @arrow_udf("intersection bigint, union bigint")
        def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            set_pairs = (
                (
                    _build_shingle_set(a.as_py(), width),
                    _build_shingle_set(b.as_py(), width),
                )
                for a, b in zip(left_texts, right_texts)
            )
            return pa.array(
                [
                    {"intersection": len(a & b), "union": len(a | b)}
                    for a, b in set_pairs
                ]
            )

        return compute_overlap(left.cast("binary"), right.cast("binary"))


def compute_estimate_cutoff(
    threshold: float, sketch_size: int, risk: float
) -> Fraction:
    """Return the similarity estimate that a pair at the threshold falls below with probability at most ``risk``."""
    binomial_pmf = (
        math.comb(sketch_size, hits)
        * threshold**hits
        * (1 - threshold) ** (sketch_size - hits)
        for hits in range(sketch_size)
    )
    return Fraction(
        max(1, sum(cdf <= risk for cdf in accumulate(binomial_pmf))), sketch_size
    )


def _build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def compute_shingle_hashes(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct 64-bit shingle hashes in ascending order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    words_remaining = offsets[text_idx + 1] - np.arange(len(text_idx))
    hashes = np.zeros(len(text_idx), np.uint64)
    for shift in range(width):
        hashes = (
            hashes + np.where(words_remaining > shift, np.roll(word_hashes, -shift), 0)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    ends = np.maximum(
        offsets[1:] - width + 1, np.minimum(offsets[:-1] + 1, offsets[1:])
    )
    hash_sets = [
        _dedupe_sorted(hashes[start:end].view(np.int64))
        for start, end in zip(offsets, ends)
    ]
    return list_array(
        np.concatenate(hash_sets),
        sizes_to_offsets([len(values) for values in hash_sets]),
    )


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
