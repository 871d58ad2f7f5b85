"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Rows are sorted by label and split into equal-sized shards, so frequent labels and duplicate vectors cause no skew.
Anchors are routed in blocks to the shards that may contain matches. An R-tree finds each anchor's exact top-k rows
per shard, and Spark merges the per-shard results. The search runs once for positives and once for negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from foldwright.arrow import to_matrix
from foldwright.llm.box_tree import NO_ROW, UNBOUNDED, BoxTree
from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.operators.ordering import with_row_numbers
from foldwright.session import values_per_block
from foldwright.workspace import ship_package

_MIN_ROWS_PER_SHARD = 64
_MAX_EXACT_DOUBLE_INT = 2**52
_HIT_COLUMNS = ("anchor", "slot", "row", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Build training triplets from a table with an integer ``vec_id``, an ``embedding`` and an integer ``label``.

    Each component x is quantised to floor(scale * x). A row's score is its exact inner product with the anchor; rows
    are ranked by descending score, then ascending id. An anchor's positives are the top-ranked other rows with the
    same label. For each positive, the negatives are the top-ranked rows with a different label whose score is within
    ``window_percent`` of the positive's score. The upper bound excludes rows that are probably mislabelled; a
    positive that scores below 0 gets no negatives.

    Returns anchor_id, positive_id, the negative's 1-based ``rank``, negative_id, positive_score, negative_score and
    positive_rank. Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Rows are not deduplicated, other columns are ignored, and empty input returns no rows.
    Raises ``ValueError`` if a score could reach 2 ** 62.
    """
    with ScratchSpace() as scratch:
        shards = _Shards.of(_quantise_embeddings(embeddings, is_anchor, scale), scratch)
        anchors = shards.anchors.frame
        unbounded_windows = array(array(lit(1 - UNBOUNDED), lit(UNBOUNDED)))
        positive_hits = scratch.store(
            shards.search(
                anchors.withColumn("windows", unbounded_windows), positives, True
            )
        ).frame

        ranked_windows = sort_array(
            collect_list(struct("rank", _score_window(*window_percent).alias("ends")))
        )
        windows = positive_hits.groupBy("anchor").agg(
            ranked_windows["ends"].alias("windows")
        )
        negative_hits = shards.search(anchors.join(windows, "anchor"), negatives, False)
        pairs = positive_hits.join(
            anchors.selectExpr("anchor", "vec_id AS anchor_id"), "anchor"
        )
        pairs = pairs.withColumn("slot", col("rank").cast("bigint") - 1)
        triplets = negative_hits.alias("negative").join(
            pairs.alias("positive"), ["anchor", "slot"]
        )
        return MaterializedTable.of(
            triplets.selectExpr(
                "anchor_id",
                "positive.vec_id AS positive_id",
                "negative.rank",
                "negative.vec_id AS negative_id",
                "positive.score AS positive_score",
                "negative.score AS negative_score",
                "positive.rank AS positive_rank",
            )
        ).frame


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return valid rows with an integer ``vector``. Oversized components are clamped to a value rejected later."""
    components = col("embedding").cast("array<double>")
    limit = lit(2.0**32)
    is_valid = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(
        components, lambda x: floor(greatest(-limit, least(x * scale, limit)))
    )
    keys = [col(name).cast("bigint").alias(name) for name in ("vec_id", "label")]
    rows = embeddings.filter(is_valid).select(
        *keys, vector.alias("vector"), is_anchor.alias("is_anchor")
    )
    return rows.dropna(subset=["vec_id", "label"])


def _score_window(min_percent: int, max_percent: int) -> Column:
    one_percent = col("score").cast("decimal(20, 0)") * expr("0.01BD")
    return array(
        ceil(one_percent * min_percent), floor(one_percent * max_percent)
    ).cast("array<bigint>")


@dataclass(frozen=True)
class _Shards:
    """Sharded vectors: ``points`` with their ``row`` and ``shard``, and ``anchors`` with their label's shard range."""

    points: DataFrame
    anchors: MaterializedTable
    count: int
    blocks: int
    score_type: type

    @classmethod
    def of(cls, rows: DataFrame, scratch: ScratchSpace) -> _Shards:
        spark = rows.sparkSession
        rows = scratch.store(rows).frame
        # By the Cauchy-Schwarz inequality, no score exceeds the largest squared norm.
        sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        num_rows, dim, max_sq_norm = rows.select(
            F.count("*"), F.max(size("vector")), F.max(sq_norm)
        ).first()
        dim = dim or 1
        # The norm of a bounding box corner is at most sqrt(dim) times the largest vector norm.
        score_bound = (max_sq_norm or 0) * math.sqrt(dim)
        if score_bound >= UNBOUNDED:
            raise ValueError(
                "the vectors are too long for 64-bit scores; choose a smaller scale"
            )

        max_rows = max(1, values_per_block(spark) // dim)
        rows_per_partition = math.ceil(
            num_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        shard_size = min(max_rows, max(_MIN_ROWS_PER_SHARD, rows_per_partition))
        padded = concat(
            col("vector").cast("array<int>"), array_repeat(lit(0), dim - size("vector"))
        )
        points, _ = with_row_numbers(
            rows.withColumn("vector", padded),
            ["label", col("vector")[0], "vec_id"],
            "row",
        )
        points = points.withColumn("shard", expr(f"int(row DIV {shard_size})"))

        spans = scratch.store(
            points.groupBy("label").agg(
                F.min("shard").alias("first"), F.max("shard").alias("last")
            )
        )
        joined, span = spans.lookup(points.filter("is_anchor"), {"label": "label"})
        shard_bounds = [span[name].alias(name) for name in ("first", "last")]
        anchors = scratch.store(
            joined.select(
                col("row").alias("anchor"), "vec_id", "label", "vector", *shard_bounds
            )
        )
        num_blocks = math.ceil(anchors.rows / max_rows)
        score_type = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64
        return cls(
            points.drop("is_anchor"),
            anchors,
            max(1, math.ceil(num_rows / shard_size)),
            max(1, num_blocks),
            score_type,
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the vec_id, score and rank of the top-k rows per ``anchor`` and ``slot`` (index into ``windows``)."""
        ship_package(anchors.sparkSession)
        score_type = self.score_type

        def search_shard(anchor_block: pa.Table, shard_points: pa.Table) -> pa.Table:
            return _search_shard_top_k(
                anchor_block, shard_points, k, same_label, score_type
            )

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0), lit(count - 1)))

        if same_label:
            routed = anchors.withColumn("shard", explode(sequence("first", "last")))
        else:
            routed = anchors.withColumn("shard", explode_range(self.count)).filter(
                "shard <= first OR shard >= last"
            )
        block = pmod(xxhash64("anchor"), lit(self.blocks)).cast("int").alias("block")
        sides = (
            routed.select("shard", block, "anchor", "label", "vector", "windows"),
            self.points.withColumn("block", explode_range(self.blocks)),
        )
        anchor_groups, point_groups = (
            side.repartition(self.count * self.blocks, "shard", "block").groupBy(
                "shard", "block"
            )
            for side in sides
        )
        hits = anchor_groups.cogroup(point_groups).applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
        rank = row_number().over(
            Window.partitionBy("anchor", "slot").orderBy(desc("score"), "vec_id", "row")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard_top_k(
    anchor_block: pa.Table,
    shard_points: pa.Table,
    k: int,
    same_label: bool,
    score_type: type,
) -> pa.Table:
    """Return one shard's top-k rows for each score window in a block of anchors."""
    if not len(anchor_block) or not len(shard_points):
        return pa.table({name: np.empty(0, np.int64) for name in _HIT_COLUMNS})
    shard_points = shard_points.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    rows, ids, labels = (
        shard_points[name].to_numpy() for name in ("row", "vec_id", "label")
    )
    windows = anchor_block["windows"].combine_chunks()
    anchor_idx = pc.list_parent_indices(windows).to_numpy()
    slots = np.arange(len(anchor_idx)) - np.searchsorted(anchor_idx, anchor_idx)
    anchors, anchor_labels = (
        anchor_block[name].to_numpy()[anchor_idx] for name in ("anchor", "label")
    )

    def is_eligible(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        labels_match = anchor_labels[queries, None] == labels[points]
        return (
            labels_match & (anchors[queries, None] != rows[points])
            if same_label
            else ~labels_match
        )

    tree = BoxTree(to_matrix(shard_points["vector"]).astype(score_type))
    vectors = to_matrix(anchor_block["vector"])[anchor_idx]
    score_bounds = to_matrix(windows.flatten())
    scores, top_points = tree.search(
        vectors.astype(score_type), score_bounds.astype(score_type), k, is_eligible
    )
    query, rank = np.nonzero(top_points != NO_ROW)
    point = top_points[query, rank]
    columns = (
        anchors[query],
        slots[query],
        rows[point],
        ids[point],
        scores[query, rank].astype(np.int64),
    )
    return pa.table(dict(zip(_HIT_COLUMNS, columns)))
