"""Build connected components of verified near duplicates from candidate buckets, avoiding all-pairs comparison.

No link between two members of a bucket is missed, regardless of bucket size:

1. Members of a small bucket are compared pairwise; members of a large bucket only with its leader, the most
   representative member. This resolves a group of near duplicates with one comparison per member.
2. Members of large buckets that still span several components are reindexed by their rarest shingles (prefix
   filtering). Two similar sets always share one of these, and its position bounds their overlap (Xiao et al. 2008),
   so texts that share only boilerplate are pruned here.
3. Within those posting lists, only members of different components are compared.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foldwright.llm.components import ConnectedComponents
from foldwright.llm.stored import ScratchSpace, MaterializedTable

SMALL_BUCKET_SIZE = 8
_MAX_CANDIDATES_PER_NODE = 64
_MEMBERS_PER_BLOCK = 2000
_PAIRS_PER_TASK = 20_000
_TEXT_BYTES_PER_TASK = 1 << 20


class JaccardVerifier(ABC):
    """Checks whether the exact Jaccard similarity of two texts' shingle sets is at least ``threshold``."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)

    @abstractmethod
    def shingles(self, text: Column) -> Column:
        """Return an array with one element per distinct shingle."""

    @abstractmethod
    def overlap(self, left: Column, right: Column) -> Column:
        """Return a struct with the ``intersection`` and ``union`` sizes of two texts' shingle sets."""

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Prefilter candidate pairs before exact comparison. Keeps all pairs by default."""
        return pairs


def drop_singleton_buckets(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep postings whose ``bucket`` has at least two entries, and add the bucket size as ``members``."""
    bucket_sizes = scratch.store(postings.groupBy("bucket").count().filter("count > 1"))
    joined, bucket_size = bucket_sizes.lookup(postings, {"bucket": "bucket"})
    return joined.filter(bucket_size.exists).select(
        *postings.columns, bucket_size["count"].alias("members")
    )


def link(
    postings: MaterializedTable,
    texts: MaterializedTable,
    jaccard: JaccardVerifier,
    scratch: ScratchSpace,
) -> ConnectedComponents:
    """Connect nodes that share a bucket and pass exact Jaccard verification.

    ``postings`` has columns bucket, node, members and priority, which is highest for the most representative text.
    ``texts`` has columns node and text, and covers every node in ``postings``.
    """
    return (
        _Linker(texts, jaccard, scratch).link(postings)
        if postings.rows
        else ConnectedComponents(scratch)
    )


class _Linker:
    def __init__(
        self, texts: MaterializedTable, jaccard: JaccardVerifier, scratch: ScratchSpace
    ):
        self.texts = texts
        self.jaccard = jaccard
        self.scratch = scratch
        self.components = ConnectedComponents(scratch)

    def link(self, postings: MaterializedTable) -> ConnectedComponents:
        is_small = col("members") <= SMALL_BUCKET_SIZE
        large_buckets = postings.frame.filter(~is_small)
        leaders = self.scratch.store(
            large_buckets.groupBy("bucket").agg(
                _highest_priority_node().alias("leader")
            )
        )
        joined, bucket = leaders.lookup(large_buckets, {"bucket": "bucket"})
        leader_pairs = joined.select(
            bucket["leader"].alias("left"), col("node").alias("right")
        )
        self._compare(
            leader_pairs.union(
                _generate_small_bucket_pairs(postings.frame.filter(is_small))
            )
        )
        if leaders.rows and (unresolved := self._unsettled_texts(large_buckets)).rows:
            self._settle(self.scratch.store(self._rarest_shingles(unresolved)).frame)
        return self.components

    def _compare(self, pairs: DataFrame) -> None:
        """Verify candidate pairs and merge the components of those that match. Only ``left`` may contain hot keys."""
        candidates = self.scratch.store(
            self.jaccard.plausible(pairs.filter("left != right").distinct())
        )
        if not candidates.rows:
            return
        parallelism = pairs.sparkSession.sparkContext.defaultParallelism
        partitioned = candidates.frame.repartition(
            max(parallelism, candidates.rows // _PAIRS_PER_TASK), "left", "right"
        )
        partitioned, left = self.texts.lookup(partitioned, {"node": "left"})
        partitioned, right = self.texts.lookup(
            partitioned, {"node": "right"}, hot_keys=False
        )
        overlaps = partitioned.select(
            "left",
            "right",
            inline(array(self.jaccard.overlap(left["text"], right["text"]))),
        )
        numer, denom = self.jaccard.threshold.as_integer_ratio()
        self.components = self.components.union(
            overlaps.filter(f"intersection * {denom}L >= `union` * {numer}L")
        )

    def _unsettled_texts(self, postings: DataFrame) -> MaterializedTable:
        """Return the texts in buckets that span more than one component."""
        by_bucket = self.components.find(postings.select("bucket", "node")).groupBy(
            "bucket"
        )
        unresolved = self.scratch.store(
            by_bucket.agg(expr("min(component) < max(component) AS mixed")).filter(
                "mixed"
            )
        )
        joined, bucket = unresolved.lookup(postings, {"bucket": "bucket"})
        nodes = joined.filter(bucket.exists).select("node").distinct()
        joined, text_lookup = self.texts.lookup(nodes, {"node": "node"}, hot_keys=False)
        return self.scratch.store(
            joined.select("node", text_lookup["text"].alias("text"))
        )

    def _rarest_shingles(self, texts: MaterializedTable) -> DataFrame:
        """Build prefix-filter postings: index each text by the shingles that could be its rarest shared with a match.

        If a shingle is the rarest one shared, the matching text has at most ``widest`` shingles.
        """
        parallelism = texts.frame.sparkSession.sparkContext.defaultParallelism
        # Repartition by node first so that ranking the exploded shingles does not need another shuffle.
        partitioned = texts.frame.repartition(
            max(parallelism, texts.totals["bytes"] // _TEXT_BYTES_PER_TASK), "node"
        )
        sets = partitioned.select(
            "node", explode(array(self.jaccard.shingles(col("text")))).alias("set")
        )
        exploded = sets.select("node", "set", size("set").alias("size")).withColumn(
            "shingle", explode("set")
        )
        shared = drop_singleton_buckets(
            exploded.select("node", "size", xxhash64("shingle").alias("bucket")),
            self.scratch,
        )
        frequency_rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("members"), "bucket")
        )
        numer, denom = self.jaccard.threshold.as_integer_ratio()
        return (
            shared.withColumn("most_shared", frequency_rank)
            .filter(f"most_shared * {denom}L >= size * {numer}L")
            .withColumn(
                "widest", expr(f"most_shared * {numer + denom}L DIV {numer} - size")
            )
            .select(
                "bucket",
                "node",
                "size",
                "widest",
                (col("widest") / col("size")).alias("priority"),
            )
        )

    def _settle(self, postings: DataFrame) -> None:
        """Compare pairs across components. While there are too many, first merge components via leader comparisons."""
        prev_num_pairs = math.inf
        while (posting_lists := self._open_lists(postings)).rows:
            num_pairs = posting_lists.totals["pairs"]
            if (
                num_pairs <= _MAX_CANDIDATES_PER_NODE * posting_lists.rows
                or num_pairs > 0.75 * prev_num_pairs
            ):
                self._compare(_generate_cross_component_pairs(posting_lists.frame))
                return
            self._compare(
                posting_lists.frame.select(
                    col("leader").alias("left"), col("node").alias("right")
                )
            )
            postings = posting_lists.frame.filter("node != leader").select(
                *postings.columns
            )
            prev_num_pairs = num_pairs

    def _open_lists(self, postings: DataFrame) -> MaterializedTable:
        """Return the postings that may still have a match in another component, with their bucket's statistics."""
        with_components = self.components.find(postings)
        component_stats = with_components.groupBy("bucket", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("widest").alias("widest"),
            F.max("priority").alias("priority"),
            _highest_priority_node().alias("node"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            max_by("component", struct("members", "component")).alias("main"),
            F.min("size").alias("size"),
            F.max("widest").alias("widest"),
            _highest_priority_node().alias("leader"),
        )
        joined, stats = self.scratch.store(bucket_stats.filter("outsiders > 0")).lookup(
            with_components, {"bucket": "bucket"}
        )
        candidates = joined.filter(
            (col("widest") >= stats["size"]) & (col("size") <= stats["widest"])
        )
        stat_cols = [stats[name].alias(name) for name in ("members", "main", "leader")]
        num_pairs = when(col("component") != col("main"), col("members").cast("double"))
        return self.scratch.store(
            candidates.select(*with_components.columns, *stat_cols), pairs=num_pairs
        )


def _highest_priority_node() -> Column:
    """Select the highest-priority node. The tiebreaker is encoded numerically because a struct would force a sort."""
    return max_by(
        "node", col("priority") * (1 + col("node").bitwiseAND(2**30 - 1) * 2.0**-50)
    )


def _generate_small_bucket_pairs(postings: DataFrame) -> DataFrame:
    ranked_nodes = sort_array(collect_list(struct("priority", "node")), asc=False)[
        "node"
    ]
    buckets = postings.groupBy("bucket").agg(ranked_nodes.alias("nodes"))
    left_nodes = buckets.select("nodes", posexplode("nodes").alias("place", "left"))
    return left_nodes.select(
        "left",
        explode(F.slice("nodes", col("place") + 2, SMALL_BUCKET_SIZE)).alias("right"),
    )


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Pair nodes outside a bucket's largest component with members of its other components, using a salted join."""
    num_blocks = ceil(col("members") / _MEMBERS_PER_BLOCK)
    salted = postings.withColumn("block", pmod(xxhash64("node"), num_blocks)).alias(
        "member"
    )
    replicated = postings.filter("component != main").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    return (
        replicated.alias("outsider")
        .join(salted, ["bucket", "block"])
        .filter(
            "member.component = member.main OR member.component < outsider.component"
        )
        .filter("member.size <= outsider.widest AND outsider.size <= member.widest")
        .selectExpr("outsider.node AS left", "member.node AS right")
    )
