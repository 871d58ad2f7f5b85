"""Build a trie of conversations to measure how much text a prefix cache would save.

The trie is built bottom-up by repeated truncation. At each depth, the conversations that end there are unioned with
the nodes carried up from deeper levels. Grouping them by their turns yields that depth's nodes and their totals in
one step. The last turn is then dropped, so that the next pass groups each node with its siblings.

Every grouping is a Spark aggregation, so a prefix shared by most conversations does not overload a task. Depths at
which no rows merge are skipped together: a long conversation adds no passes unless others branch off it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    element_at,
    lit,
    md5,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.llm.text import WORD_PATTERN, int_array_literal, text_or_empty
from foldwright.operators.ordering import running_totals, with_row_numbers
from foldwright.workspace import ship_package

_KEY_PARTS = 4
_IDS_PER_PIECE = 4096
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct prefix of turns; conversations with that prefix are its members.

    Each node has the 128-bit keys ``node`` and ``parent``, its ``depth``, its smallest member id ``conv_id`` and its
    parent's ``parent_conv_id``, the member count ``n_convs``, ``n_children``, and the ``turn_digest`` and ``n_words``
    of its last turn. Over its subtree, itself included, ``n_leaves`` counts the leaves and ``saved_tokens`` the words
    saved by storing each node once rather than once per member. ``ends`` maps each ``conv_id`` to its last ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls, conversations: DataFrame, conv_ids: DataFrame | None = None
    ) -> PrefixTrie:
        """Build the trie from rows of conv_id, turn, role and text. ``conv_ids`` can add conversations with no turns.

        Turns are ordered by ``turn``, nulls first, then by role and text; duplicate rows count as separate turns.
        A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts of any length are
        compared by SHA-256 digest. Other columns are ignored. With no conversations there are no nodes, not even a root.
        """
        with ScratchSpace() as scratch:
            prefixes = scratch.store(
                _compute_prefix_keys(_select_turns(conversations), conv_ids, scratch)
            ).frame
            branch_depths = _find_branch_depths(prefixes)
            terminal_nodes = scratch.store(
                _deduplicate_conversations(prefixes, branch_depths),
                partition_by="level",
            ).frame
            branches = scratch.store(
                _build_branch_nodes(terminal_nodes, branch_depths, scratch)
            )
            nodes = MaterializedTable.of(
                _expand_branches(branches, prefixes, branch_depths)
            ).frame
            return cls(
                nodes,
                MaterializedTable.of(
                    prefixes.filter("is_last").select("conv_id", "node")
                ).frame,
            )

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null for the root."""
        turns = (
            _select_turns(conversations)
            .select("conv_id", _turn_digest().alias("turn_digest"), "role", "text")
            .distinct()
        )
        return self.nodes.join(turns, ["conv_id", "turn_digest"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined ids of conversations ending there.

        This allows two tries to be compared without comparing their id lists. Long lists are serialised in chunks
        across tasks and hashed incrementally, so a full list is never held in memory.
        """
        ship_package(self.ends.sparkSession)
        numbered, _ = with_row_numbers(self.ends, ["node", "conv_id"], "position")
        chunks = numbered.groupBy(
            "node", F.expr(f"position DIV {_IDS_PER_PIECE}").alias("piece")
        )
        id_strings = chunks.agg(
            array_join(sort_array(collect_list("conv_id")), ",").alias("ids")
        )
        sorted_chunks = id_strings.repartition("node").sortWithinPartitions(
            "node", "piece"
        )
        joined = self.nodes.join(
            sorted_chunks.mapInArrow(
                _build_digest_lists, "node binary, ends_sha256 string"
            ),
            "node",
            "left",
        )
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _select_turns(conversations: DataFrame) -> DataFrame:
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return conversations.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"), "turn", *text_cols
    )


def _turn_digest() -> Column:
    return unhex(sha2(concat_ws(":", octet_length("role"), "role", "text"), 256))


def _compute_prefix_keys(
    turns: DataFrame, conv_ids: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per conversation and ``depth`` (from 0), with the prefix key and the cumulative ``words``.

    Keys are derived from running sums of hashes of each turn and its depth. Unlike a hash chain, sums can be computed
    in parallel, however long the conversation is.
    """
    hash_parts = {
        f"part{n}": shiftright(xxhash64(lit(n), "depth", "turn_digest"), 32)
        for n in range(_KEY_PARTS)
    }
    value_cols = {**hash_parts, "words": col("n_words")}
    prefix_sums = running_totals(
        _number_turns(turns, conv_ids, scratch), ["conv_id"], ["depth"], value_cols
    )

    def build_key(sums: list[Column]) -> Column:
        return unhex(md5(concat_ws(",", *sums)))

    return prefix_sums.select(
        *["conv_id", "depth", "is_last", "turn_digest", "n_words"],
        (col("words_before") + col("n_words")).alias("words"),
        build_key(
            [col(f"{name}_before") + part for name, part in hash_parts.items()]
        ).alias("node"),
        when(
            col("depth") > 0, build_key([col(f"{name}_before") for name in hash_parts])
        ).alias("parent"),
    )


def _number_turns(
    turns: DataFrame, conv_ids: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    """Hash and number each conversation's turns, after a root row. Text is sorted only where needed to break a tie."""
    turn_key = xxhash64("conv_id", "turn")
    duplicate_keys = scratch.store(
        turns.groupBy(turn_key.alias("place")).count().filter("count > 1")
    )
    joined, duplicate = duplicate_keys.lookup(turns, {"place": turn_key})
    digests = joined.select(
        "conv_id",
        "turn",
        when(duplicate.exists, struct("role", "text")).alias("tie_break"),
        _turn_digest().alias("turn_digest"),
        regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    all_conv_ids = turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select(col("conv_id").cast("bigint")).dropna()
        )
    with_roots = digests.unionByName(
        all_conv_ids.distinct().withColumn("n_words", lit(0)), allowMissingColumns=True
    )
    order_by = [col("turn_digest").isNotNull(), "turn", "tie_break"]
    return running_totals(
        with_roots, ["conv_id"], order_by, {"rows": lit(1)}
    ).selectExpr(
        "conv_id",
        "rows_before AS depth",
        "rows_before + 1 = rows_total AS is_last",
        "turn_digest",
        "n_words",
    )


def _find_branch_depths(prefixes: DataFrame) -> list[int]:
    """Return depth 0 and every depth at which conversations diverge, or one ends while another continues.

    The result is small: producing k branch depths takes about k * k / 2 turns.
    """
    child_edges = prefixes.filter("depth > 0").selectExpr(
        "parent AS node", "depth - 1 AS depth", "xxhash64(node) AS way"
    )
    edges_by_node = child_edges.union(
        prefixes.filter("is_last").selectExpr("node", "depth", "0L AS way")
    ).groupBy("node", "depth")
    branch_nodes = edges_by_node.agg(
        (F.min("way") < F.max("way")).alias("forks")
    ).filter("forks")
    return sorted({0, *branch_nodes.select(collect_set("depth")).first()[0]})


def _deduplicate_conversations(
    prefixes: DataFrame, branch_depths: Sequence[int]
) -> DataFrame:
    """Merge identical conversations into one leaf node whose ``path`` lists its prefixes at the branch depths."""
    is_branch_depth = array_contains(int_array_literal(branch_depths), col("depth"))
    path = sort_array(
        collect_list(when(is_branch_depth, struct("depth", "node", "words")))
    ).alias("path")
    last_node = F.max(struct("depth", "node", "words")).alias("last")
    conv_paths = (
        prefixes.filter(is_branch_depth | col("is_last"))
        .groupBy("conv_id")
        .agg(path, last_node)
    )
    deduplicated = conv_paths.groupBy("path", "last").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    stat_cols = (
        "conv_id",
        "n_convs",
        "0L AS n_children",
        "1L AS n_leaves",
        "0L AS saved_below",
    )
    return deduplicated.selectExpr("last.*", *stat_cols, "path", "size(path) AS level")


def _build_branch_nodes(
    terminal_nodes: DataFrame, branch_depths: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Return the leaves and the nodes at branch depths. A row's ``level`` is the number of branch depths above it."""
    level_tables: list[MaterializedTable] = []
    for level in range(len(branch_depths), 0, -1):
        level_input = terminal_nodes.filter(col("level") == level)
        if level_tables:
            level_input = level_input.unionByName(level_tables[-1].frame)
        level_tables.append(scratch.store(_regroup_and_strip(level_input)))
    branch_nodes = terminal_nodes.sparkSession.read.schema(
        terminal_nodes.schema
    ).parquet(*[table.folder.path for table in level_tables])
    return branch_nodes.unionByName(
        terminal_nodes.filter("depth > element_at(path, -1).depth")
    ).drop("path")


def _regroup_and_strip(arrivals: DataFrame) -> DataFrame:
    """Aggregate rows with the same path into that path's last node, then drop that node from the path."""
    last_node = element_at("path", -1)
    is_child = col("depth") > last_node["depth"]
    saved_words = col("saved_below") + (col("n_convs") - 1) * (
        col("words") - last_node["words"]
    )
    aggregations = {
        "conv_id": F.min("conv_id"),
        "n_convs": F.sum("n_convs"),
        "n_children": count_if(is_child),
        "n_leaves": coalesce(F.sum(when(is_child, col("n_leaves"))), lit(1)),
        "saved_below": F.sum(saved_words),
    }
    nodes = arrivals.groupBy("path").agg(
        last_node.alias("end"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return nodes.selectExpr(
        "end.*",
        *aggregations,
        "slice(path, 1, size(path) - 1) AS path",
        "size(path) - 1 AS level",
    )


def _expand_branches(
    branches: MaterializedTable, prefixes: DataFrame, branch_depths: Sequence[int]
) -> DataFrame:
    """Expand the branch nodes into the full set of trie nodes.

    Nodes between a branch and the branch depth above it share its members and come from its smallest ``conv_id``.
    """
    level = size(
        F.filter(int_array_literal(branch_depths), lambda depth: depth < col("depth"))
    )
    joined, branch = branches.lookup(prefixes, {"conv_id": "conv_id", "level": level})
    joined, parent = branches.lookup(joined.filter(branch.exists), {"node": "parent"})
    words_to_branch = branch["words"] - col("words") + col("n_words")
    return joined.select(
        *["node", "parent", "conv_id", "depth"],
        when(col("depth") > 0, coalesce(parent["conv_id"], "conv_id")).alias(
            "parent_conv_id"
        ),
        branch["n_convs"].alias("n_convs"),
        when(col("depth") == branch["depth"], branch["n_children"])
        .otherwise(1)
        .alias("n_children"),
        branch["n_leaves"].alias("n_leaves"),
        (branch["saved_below"] + (branch["n_convs"] - 1) * words_to_branch).alias(
            "saved_tokens"
        ),
        *["turn_digest", "n_words"],
    )


def _build_digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(node_chunks):
                digest.update(f",{ids}".encode() if index else ids.encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while batch := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
