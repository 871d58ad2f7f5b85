"""Test the conversation trie against a tuple-based reference implementation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from foldwright.llm import prefix_trie
from foldwright.llm.prefix_trie import PrefixTrie
from foldwright.operators.frames import create_local_table
from tests.llm.brute_force import TRIE_COLUMNS, build_trie_rows, turns_by_conversation
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text

pytestmark = pytest.mark.usefixtures("few_tasks")

EDGE_CASE_TURNS = [
    *[(500, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
    *[(501, None, None, None), (502, 7, "", ""), (502, 7, "", "")],
    *[
        (503, 1, "user", "b"),
        (503, 1, "user", "a"),
        (503, 1, "assistant", "z"),
        (503, None, "system", "first"),
    ],
    *[
        (-504, 0, "system", "first"),
        (-504, 5, "assistant", "z"),
        (-504, 9, "user", "a"),
    ],
    *[
        (505, 0, "a", "b:c"),
        (506, 0, "a:b", "c"),
        (None, 0, "user", "in no conversation"),
    ],
    *[(conv_id, 0, "user", generate_text("long", 30_000)) for conv_id in (507, 508)],
    *[
        (509, 0, "user", "x"),
        (509, 1, "user", "y"),
        (510, 0, "user", "y"),
        (510, 1, "user", "x"),
    ],
]


def make_branching_turns():
    """Generate conversations from a few sentences to force shared prefixes, extensions and duplicates. A third are identical."""
    rng, rows = random.Random(0), []
    for conv_id in range(120):
        texts = (
            rng.choices(["hi you", "go on", "a b c"], k=conv_id % 7)
            if conv_id % 3
            else ["hi you"] * 2
        )
        rows += [
            (conv_id, 2 * turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    return rows


def make_conversations_df(spark, rows):
    turns_df = create_local_table(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(3)
    return turns_df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "depth", "path", "level")}
    )


def report(trie):
    return sorted(map(tuple, trie.with_end_digests().select(*TRIE_COLUMNS).collect()))


def test_nodes_match_brute_force_and_reconstruct_all_conversations(spark):
    rows = make_branching_turns() + EDGE_CASE_TURNS
    turns_df = make_conversations_df(spark, rows)
    expected = turns_by_conversation(rows) | {7000: (), -7000: ()}
    trie = PrefixTrie.of(
        turns_df,
        create_local_table(
            spark, [(7000,), (7000,), (-7000,), (3,), (None,)], "conv_id int"
        ),
    )
    assert report(trie) == build_trie_rows(expected)

    nodes = {bytes(row.node): row for row in trie.with_turns(turns_df).collect()}
    assert len(nodes) == trie.nodes.count()
    for conv_id, key in trie.ends.collect():
        reconstructed, node = (), nodes[bytes(key)]
        while node.parent is not None:
            reconstructed = ((node.role, node.text), *reconstructed)
            node = nodes[bytes(node.parent)]
        assert reconstructed == expected.pop(conv_id)
    assert not expected


def test_large_scale_plan_matches_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 7)
    rows = make_branching_turns() + EDGE_CASE_TURNS
    assert report(PrefixTrie.of(make_conversations_df(spark, rows))) == build_trie_rows(
        turns_by_conversation(rows)
    )


def test_long_conversations_require_one_pass_per_divergence_point(spark, monkeypatch):
    passes = []
    original_regroup = prefix_trie._regroup_and_strip
    monkeypatch.setattr(
        prefix_trie,
        "_regroup_and_strip",
        lambda df: passes.append(df) or original_regroup(df),
    )
    lengths = {1: 300, 2: 300, 3: 200, 4: 250}
    turn_keys = [
        (conv_id, turn) for conv_id, length in lengths.items() for turn in range(length)
    ]
    rows = [
        (*key, "user", "another way" if key == (4, 220) else f"turn {key[1]}")
        for key in turn_keys
    ]
    assert report(PrefixTrie.of(make_conversations_df(spark, rows))) == build_trie_rows(
        turns_by_conversation(rows)
    )
    assert len(passes) == len([0, 200, 220])


def test_empty_table_has_no_nodes(spark):
    assert report(PrefixTrie.of(make_conversations_df(spark, []))) == []
