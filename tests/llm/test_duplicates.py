"""Tests for fuzzy deduplication of documents and lines, and its shared utilities, against brute-force results."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, xxhash64

from foldwright.llm import line_dedup, linking
from foldwright.llm.components import ConnectedComponents
from foldwright.llm.line_dedup import (
    CharacterJaccard,
    BitmapFilteredJaccard,
    compute_band_signatures,
    drop_repeated_lines,
    compute_shingle_bitmaps,
)
from foldwright.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    compute_shingle_hashes,
)
from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.operators.frames import create_local_table
from foldwright.workspace import exists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    brute_force_groups,
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)

pytestmark = pytest.mark.usefixtures("few_tasks")


def word_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def character_shingles(line):
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def test_lookup_spreads_hot_key_and_scratch_tables_are_deleted(spark, as_if_huge):
    skewed_df = spark.range(0, 600, 1, 6).withColumn(
        "key", expr("if(id % 3 = 0, 7, nullif(id, 1))")
    )
    with ScratchSpace() as scratch:
        lookup_table = scratch.store(
            spark.range(300).selectExpr("int(id) AS key", "2 * id AS twice")
        )
        joined_df, lookup_columns = lookup_table.lookup(skewed_df, {"key": "key"})
        actual = joined_df.select(
            "key", lookup_columns["twice"], spark_partition_id()
        ).collect()
    assert len(actual) == 600
    assert all(
        value == (2 * key if key is not None and key < 300 else None)
        for key, value, _ in actual
    )
    assert len({partition_id for key, _, partition_id in actual if key == 7}) > 1
    assert not exists(spark, lookup_table.folder.path)


def test_union_find_merges_chains_stars_and_incremental_edges(spark):
    shuffled = random.Random(0).sample(range(100, 112), 12)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 220)),
    ]
    with ScratchSpace() as scratch:
        components = ConnectedComponents(scratch).union(
            create_local_table(spark, [*edges, (5, 5)], "left bigint, right bigint")
        )
        components = components.union(
            create_local_table(
                spark, [(219, 111), (3, 30)], "left bigint, right bigint"
            )
        )
        actual = dict(components.find(spark.range(300).toDF("node")).collect())
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys(
        [*shuffled, *range(200, 220), 299], 100
    )
    assert actual == {node: expected.get(node, node) for node in range(300)}


def test_skewed_bucket_matches_brute_force_with_few_comparisons(spark, monkeypatch):
    template = generate_text("template", 30)
    base = generate_text("other", 60)
    texts = [f"{template} {generate_text(i, 8)}" for i in range(150)]
    texts += [apply_random_edits(base, i, 1) for i in range(150)] + [
        f"{texts[5]}!",
        apply_random_edits(texts[9], 0, 1),
    ]
    table = MaterializedTable.of(
        create_local_table(spark, enumerate(texts), "node bigint, text string")
    )
    members_expr = f"{len(texts)} AS members"
    postings = MaterializedTable.of(
        table.frame.selectExpr(
            "1L AS bucket", "node", members_expr, "-node AS priority"
        )
    )
    pair_counts = []
    jaccard = CharacterJaccard(8, 0.8)
    monkeypatch.setattr(
        jaccard,
        "plausible",
        lambda pairs_df: pair_counts.append(pairs_df.count()) or pairs_df,
    )
    with ScratchSpace() as scratch:
        actual = dict(
            linking.link(postings, table, jaccard, scratch)
            .find(table.frame.select("node"))
            .collect()
        )
    groups = brute_force_groups(
        {node: character_shingles(text) for node, text in enumerate(texts)}
    )
    assert actual == {node: min(group) for node, group in groups.items()}
    assert sum(pair_counts) < 8 * len(texts)


@pytest.mark.parametrize("width", [1, 4, 5])
def test_one_hash_for_each_distinct_shingle(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b " * 50,
        "A b C d E",
        "a B c D e",
        generate_text(0, 5000),
    ]
    hashes = compute_shingle_hashes(
        pa.array(["skipped", *texts])[1:], width
    ).to_pylist()
    assert [len(values) for values in hashes] == [
        len(word_shingles(text, width)) for text in texts
    ]
    assert hashes[-2] == hashes[-3] and hashes[-1] == sorted(hashes[-1])


def test_near_duplicate_groups_match_brute_force(spark):
    base = generate_text("base", 200)
    long_text = generate_text("long", 30_000)
    words = generate_text("edge", 104).split()
    chain = [generate_text("chain", 150)]
    for step in range(4):
        chain.append(apply_random_edits(chain[-1], step, 2))
    at_threshold = [" ".join(words), " ".join(words[:84]), " ".join(words[-83:])]
    texts = [
        *(apply_random_edits(base, i, i % 8) for i in range(48)),
        *chain,
        *at_threshold,
    ]
    rows = with_edge_case_rows(
        [*texts, long_text, apply_random_edits(long_text, 0, 50), "ONE", "two words"]
    )

    actual = collect_and_check_passthrough(
        near_duplicate_groups(documents(spark, rows).withColumn("KEPT", lit(1))), rows
    )
    shingles = {row: word_shingles(row[1], 5) for row in rows}
    groups = brute_force_groups(shingles)
    for row in actual:
        ids = [
            doc_id for doc_id, _ in groups[row.doc_id, row.text] if doc_id is not None
        ]
        assert (row.n_shingles, row.component_id) == (
            len(shingles[row.doc_id, row.text]),
            min(ids, default=None),
        )
        assert row.kept == (row.doc_id == row.component_id)
    assert [
        len(groups[texts.index(text), text]) for text in [*at_threshold, chain[0]]
    ] == [2, 2, 1, 5]


def test_large_scale_plan_matches_brute_force_on_four_word_shingles(spark, as_if_huge):
    base = generate_text("base", 150)
    rows = list(
        enumerate(
            [
                *(apply_random_edits(base, i, 1 + i) for i in range(6)),
                *[base] * 30,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    groups = brute_force_groups(
        {doc_id: word_shingles(text, 4) for doc_id, text in rows}
    )
    actual = collect_and_check_passthrough(
        near_duplicate_groups(documents(spark, rows), shingle_words=4), rows
    )
    assert {row.doc_id: row.component_id for row in actual} == {
        doc_id: min(group) for doc_id, group in groups.items()
    }
    assert 30 < len(groups[0]) < 36


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(i, 100) for i in range(3))
    rows = [
        (2, first),
        (1, first),
        (1, first),
        (None, first),
        (1, second),
        (None, third),
        (None, third),
        (4, None),
    ]
    actual = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [(1, first), (1, second), (None, third), (4, None)]
    )


def test_line_dedup_matches_brute_force(spark):
    footer = generate_text("footer", 12)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 20_000)
    texts = [
        f"{generate_text(n, 20)}\n\n{apply_random_edits(passage, n, n % 3)}\n{footer}\n{generate_text(n, 20)}"
        for n in range(30)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            footer,
            "One\n",
            long_text,
            f"{long_text} end",
            apply_random_edits(passage, "far", 12),
        ]
    )
    assert len(assert_lines_match_brute_force(spark, rows)) > 90


def test_large_scale_line_dedup_matches_brute_force(spark, as_if_huge):
    footer = generate_text("footer", 12)
    passage = generate_text("passage", 60)
    rows = with_edge_case_rows(
        f"{generate_text(n, 20)}\n{apply_random_edits(passage, n % 3, n % 3)}\n{footer}"
        for n in range(30)
    )
    assert len(assert_lines_match_brute_force(spark, rows)) == 58


def assert_lines_match_brute_force(spark, rows):
    """Assert that line deduplication matches brute force, and return the positions of the removed lines."""
    result_df = drop_repeated_lines(
        documents(spark, rows).withColumn("original", col("text"))
    )
    lines_by_position = {
        (float("inf") if doc_id is None else doc_id, text, index): line
        for doc_id, text in rows
        for index, line in enumerate((text or "").split("\n"))
        if line.encode().strip()
    }
    groups = brute_force_groups(
        {
            position: character_shingles(line)
            for position, line in lines_by_position.items()
        }
    )
    removed = {position for position, group in groups.items() if position != min(group)}
    for row in collect_and_check_passthrough(result_df, rows):
        lines = (row.original or "").split("\n")
        expected = [
            line
            for index, line in enumerate(lines)
            if (row.doc_id, row.original, index) not in removed
        ]
        assert (row.text, row.n_lines_removed) == (
            row.original and "\n".join(expected),
            len(lines) - len(expected),
        )
    assert_no_python_udfs(result_df)
    return removed


def test_hash_collisions_do_not_drop_distinct_lines(spark, monkeypatch):
    def truncated_hash(attempt):
        return pmod(xxhash64(lit(attempt), "text"), lit(4 << 40 * attempt))

    monkeypatch.setattr(line_dedup, "_line_hash", truncated_hash)
    texts = [generate_text(i, 10) for i in range(30)]
    result_df = drop_repeated_lines(
        documents(spark, list(enumerate(texts + texts[:5])))
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == texts + [
        ""
    ] * 5


@pytest.mark.parametrize("operator", [drop_repeated_lines, near_duplicate_groups])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_line_overlaps_are_exact(spark):
    lines = [
        "a",
        "short",
        "eight ch",
        "ab" * 5,
        "ab" * 90,
        "é🙂" * 7 + "x",
        line := generate_text(1, 40),
        apply_random_edits(line, 1, 2),
    ]
    pairs_df = create_local_table(
        spark, [(a, b) for a in lines for b in lines], "left string, right string"
    )
    for left, right, sizes in pairs_df.select(
        "*", CharacterJaccard(8, 0.8).overlap(pairs_df.left, pairs_df.right)
    ).collect():
        a, b = character_shingles(left), character_shingles(right)
        assert (sizes.intersection, sizes.union) == (len(a & b), len(a | b))


def test_bitmap_filter_keeps_all_matches_and_prunes_dissimilar_pairs(spark):
    pairs = [
        (line := generate_text(i, 10 + i % 70), apply_random_edits(line, i, 1 + i % 9))
        for i in range(1500)
    ]
    pairs += [
        ("short", "short"),
        ("ab" * 5, "ab" * 900),
        (
            long_text := generate_text("long", 3000),
            apply_random_edits(long_text, 0, 50),
        ),
    ]
    lines_df = create_local_table(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "node bigint, text string",
    )
    candidates_df = spark.range(len(pairs)).selectExpr(
        "2 * id AS left", "2 * id + 1 AS right"
    )
    with ScratchSpace() as scratch:
        bitmap_filter = BitmapFilteredJaccard(
            8, 0.8, scratch.store(compute_shingle_bitmaps(lines_df, 8))
        )
        retained_ids = {
            row.left // 2 for row in bitmap_filter.plausible(candidates_df).collect()
        }
    similarities = [
        len(a & b) / len(a | b)
        for a, b in (map(character_shingles, pair) for pair in pairs)
    ]
    match_ids = {i for i, similarity in enumerate(similarities) if similarity >= 0.8}
    assert len(match_ids) > 300 and match_ids <= retained_ids
    assert min(similarities) < 0.3 and min(similarities[i] for i in retained_ids) > 0.7


def test_lsh_bands_match_pairs_at_threshold_but_not_unrelated_lines(spark):
    pairs = [
        (line := generate_text(i, 16 + i % 30), apply_random_edits(line, i, 1 + i % 3))
        for i in range(3000)
    ]
    shingles = [list(map(character_shingles, pair)) for pair in pairs]
    pairs = [
        pair
        for pair, (a, b) in zip(pairs, shingles)
        if 0.8 <= len(a & b) / len(a | b) < 0.83
    ]
    lines_df = create_local_table(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "node bigint, text string",
    )
    signatures_df = compute_band_signatures(
        lines_df, shingle_chars=8, bands=12, band_rows=4
    )
    bands = [set(row.bands) for row in signatures_df.orderBy("node").collect()]
    assert len(pairs) > 300
    assert sum(bool(a & b) for a, b in zip(bands[::2], bands[1::2])) >= 0.99 * len(
        pairs
    )
    assert not any(a & b for a, b in zip(bands[1::2], bands[2::2]))
    assert_no_python_udfs(signatures_df)


def make_near_threshold_lines(length, count):
    """Generate random lines, each paired with its shortest prefix that has a Jaccard similarity of at least 0.8."""
    rng = random.Random(length)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé🙂", k=length))
        for _ in range(count)
    ]
    return [(line, line[: length - (length - 7) // 5]) for line in lines]


@pytest.mark.parametrize("length", [12, 17, 22, 27, 32, 37, 45])
def test_lsh_bands_match_short_lines_at_threshold(spark, length):
    pairs = make_near_threshold_lines(length, 5000)
    lines_df = create_local_table(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "node bigint, text string",
    )
    bands = [
        set(keys) - {None}
        for _, keys in sorted(compute_band_signatures(lines_df, 8, 12, 4).collect())
    ]
    false_negatives = sum(not a & b for a, b in zip(bands[::2], bands[1::2]))
    # Independent bands have a false negative rate of 0.18% at the threshold.
    assert false_negatives <= 0.004 * len(pairs)
