"""Pack tokenised documents into sequences by shortest-pack-first histogram packing (Krell et al. 2021)."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from foldwright.arrow import to_lists
from foldwright.llm.batches import buffers, with_batched_column
from foldwright.llm.stored import MaterializedTable, temp_column_name
from foldwright.llm.text import merge_columns, int_array_literal
from foldwright.llm.token_ids import ID_DTYPE, with_token_ids
from foldwright.operators.frames import create_local_table
from foldwright.session import rows_per_task

PackingPattern = tuple[int, ...]
_BYTES_PER_LANE = 16 << 20
_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_pack bigint, first_sequence bigint, offset bigint"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenise documents and split each into pieces of ``capacity`` tokens plus a remainder.

    Returns doc_id, start, length, doc_tokens and ids, as in :func:`with_token_ids`. A null or empty text yields one
    piece containing only ``eos_id``. Rows with null or duplicate ids are split like any other. Long texts are never
    truncated and simply yield more pieces. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    id_bytes = ID_DTYPE.itemsize
    encoded = with_token_ids(documents.select("doc_id", "text"), tokenizer_path, eos_id)
    with_counts = encoded.withColumn("doc_tokens", expr(f"length(ids) DIV {id_bytes}"))
    pieces = with_counts.withColumn(
        "start", explode(sequence(lit(0), col("doc_tokens") - 1, lit(capacity)))
    )
    length = least(col("doc_tokens") - col("start"), lit(capacity)).alias("length")
    ids = substring(
        "ids", (col("start") * id_bytes + 1).cast("int"), lit(capacity * id_bytes)
    ).alias("ids")
    return pieces.select("doc_id", "start", length, "doc_tokens", ids)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset``, based on its ``length``.

    Only the length histogram, at most ``capacity`` counts, is collected to the driver. The resulting packing patterns
    are joined back on each piece's rank within its length. Pieces of equal length are ordered by a row hash, so the
    result doesn't depend on partitioning. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    Empty input returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    spark = pieces.sparkSession
    materialized = MaterializedTable.of(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.frame.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    rank_col = temp_column_name()
    slot_col = temp_column_name()
    slots = create_local_table(
        spark, _build_slots(shortest_pack_first(histogram, capacity)), _SLOTS_SCHEMA
    )
    slot = col(slot_col)
    rank_in_slot = col(rank_col) - slot["first_rank"]
    join_condition = (
        (col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (col(rank_col) < slot["end_rank"])
    )
    joined = _rank_pieces_by_length(materialized, histogram, rank_col).join(
        broadcast(slots.select(struct("*").alias(slot_col))), join_condition
    )
    sequence_id = slot["first_sequence"] + call_function(
        "div", rank_in_slot, slot["per_pack"]
    )
    offset = slot["offset"] + rank_in_slot % slot["per_pack"] * slot["length"]
    return joined.select(*merge_columns(pieces, sequence_id=sequence_id, offset=offset))


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ordered ``doc_ids`` and ``lengths``, and ``input_ids`` padded to capacity."""

    def pad(sequences: pa.Array) -> pa.Array:
        data, offsets = buffers(sequences)
        padded = np.full((len(sequences), capacity), pad_id, np.int32)
        padded[np.arange(capacity) < np.diff(offsets)[:, None] // ID_DTYPE.itemsize] = (
            data.view(ID_DTYPE)
        )
        return to_lists(padded)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    input_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("input_ids")
    output_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        input_ids,
    ]
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *output_cols)
    )
    return with_batched_column(
        sequences, "input_ids", "array<int>", col("input_ids"), pad
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return the packing patterns and the number of packs that use each. Each length adds at most three patterns.

    Lengths are assigned longest first to the shortest packs that have room; any remaining pieces start new packs.
    """
    heap: list[tuple[int, PackingPattern, int]] = []

    def push_pattern(pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(heap, (sum(pattern), pattern, count))

    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and heap and heap[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(heap)
            num_extended = min(count, unassigned)
            push_pattern((*pattern, length), num_extended)
            push_pattern(pattern, count - num_extended)
            unassigned -= num_extended
        num_full_packs, remainder = divmod(unassigned, capacity // length)
        push_pattern((length,) * (capacity // length), num_full_packs)
        push_pattern((length,) * remainder, 1)
    return [(pattern, count) for _, pattern, count in sorted(heap, reverse=True)]


def _build_slots(patterns: list[tuple[PackingPattern, int]]) -> list[tuple[int, ...]]:
    """Build one slot per pattern and distinct length, with the range of piece ranks assigned to it."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length, per_pack in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_pack * count,
                    per_pack,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_pack * count
            offset += per_pack * length
        first_sequence += count
    return slots


def _rank_pieces_by_length(
    pieces: MaterializedTable, histogram: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Rank pieces from 0 within each length. To avoid skew, common lengths are salted by ``lane`` before ranking."""
    spark = pieces.frame.sparkSession
    rows_per_partition = pieces.rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    max_rows_by_size = _BYTES_PER_LANE * pieces.rows // (pieces.totals["bytes"] + 1)
    rows_per_lane = max(
        1, min(rows_per_task(spark), max_rows_by_size, rows_per_partition // 4)
    )
    lanes_per_length = (
        math.ceil(histogram.get(length, 1) / rows_per_lane)
        for length in range(max(histogram, default=0) + 1)
    )

    hash_col = temp_column_name()
    salt_col = temp_column_name()
    hashable = pieces.frame.drop(
        *[
            name
            for name, dtype in pieces.frame.dtypes
            if "map<" in dtype or "variant" in dtype
        ]
    )
    salted = pieces.frame.withColumn(hash_col, xxhash64(*merge_columns(hashable)))
    salted = salted.withColumn(
        salt_col,
        pmod(hash_col, int_array_literal(lanes_per_length)[col("length").cast("int")]),
    )
    lane_sizes = salted.groupBy("length", col(salt_col).alias("lane")).count()
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    lane_offsets = MaterializedTable.of(
        lane_sizes.select("length", "lane", rows_before.alias("before"))
    )

    ranked = salted.withColumn(
        rank_col,
        row_number().over(Window.partitionBy("length", salt_col).orderBy(hash_col)),
    )
    joined, lane_offset = lane_offsets.lookup(
        ranked, {"length": "length", "lane": salt_col}, hot_keys=False
    )
    return joined.withColumn(rank_col, lane_offset["before"] + col(rank_col) - 1)
