"""Test SimHash fingerprints, pivot filtering and grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldwright.llm import jobs, pivots
from foldwright.llm.pivots import Pivots, find_candidate_pairs
from foldwright.llm.simhash import group_by_simhash, with_simhash
from foldwright.llm.stored import ScratchSpace
from foldwright.operators.frames import create_local_table
from tests.llm.brute_force import hamming_components, simhash
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)


def make_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster, and a chain of 3-bit steps with one 4-bit gap."""
    rng = random.Random(0)

    def flip_bits(fingerprint, bits):
        return fingerprint ^ sum(1 << bit for bit in bits)

    centre = rng.getrandbits(64)
    chain_start = rng.getrandbits(64)
    cluster = [
        flip_bits(centre, rng.sample(range(0, 64, 2), rng.randint(0, 5)))
        for _ in range(700)
    ]
    chain = [
        flip_bits(chain_start, range(num_bits))
        for num_bits in [*range(0, 30, 3), *range(31, 65, 3)]
    ]
    fingerprints = [
        *(rng.getrandbits(64) for _ in range(200)),
        *cluster,
        *chain,
        0,
        7,
        2**63,
        2**64 - 1,
        *[centre] * 400,
    ]
    rng.shuffle(fingerprints)
    return dict(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))


def components(spark, fingerprints, **options):
    fingerprints_df = create_local_table(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    return dict(
        group_by_simhash(fingerprints_df, **options)
        .select("doc_id", "component_id")
        .collect()
    )


def test_fingerprints_and_groups_for_edge_case_documents(spark, few_tasks):
    base_text = generate_text("base", 3000)
    near_duplicates = [
        base_text,
        base_text.replace("k", "K"),
        apply_random_edits(base_text, 1, 2),
    ]
    rows = with_edge_case_rows(
        [*near_duplicates, generate_text(2, 60_000), "ÉA b\x1fc d", "a b c d"]
    )
    actual = collect_and_check_passthrough(
        group_by_simhash(with_simhash(documents(spark, rows))), rows
    )
    assert all(row.fingerprint % 2**64 == simhash(row.text) for row in actual)
    component_by_text = {row.text: row.component_id for row in actual}
    assert [component_by_text[text] for _, text in rows[:10]] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        6,
        9,
    ]
    assert all(
        row.kept == (row.doc_id is not None and row.doc_id == row.component_id)
        for row in actual
    )


@pytest.mark.parametrize(("radius", "cell_size"), [(3, 256), (3, 8), (0, 8), (6, 64)])
def test_groups_match_brute_force_across_cell_sizes(
    spark, few_tasks, radius, cell_size
):
    fingerprints = make_clustered_fingerprints()
    actual = components(spark, fingerprints, radius=radius, cell_size=cell_size)
    assert actual == hamming_components(fingerprints, radius)


def test_large_scale_plan_matches_brute_force(spark, as_if_huge):
    fingerprints = make_clustered_fingerprints()
    actual = components(spark, fingerprints | {5000: None}, cell_size=16)
    assert actual == hamming_components(fingerprints) | {5000: 5000}


def test_cell_size_is_bounded_for_dense_clusters(spark, few_tasks):
    fingerprints_df = create_local_table(
        spark, zip(set(make_clustered_fingerprints().values())), "fingerprint bigint"
    )
    with ScratchSpace() as scratch:
        cell_sizes_df = (
            pivots._partition_into_cells(fingerprints_df, 3, Pivots.draw(), 16, scratch)
            .groupBy("cell")
            .count()
        )
        assert cell_sizes_df.agg({"count": "max"}).first()[0] <= 3 * 16


def test_pivot_filter_retains_all_close_pairs_and_prunes_most_others():
    fingerprints = np.unique(list(make_clustered_fingerprints().values()))
    pivot_distances = Pivots.draw().table(fingerprints)
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in find_candidate_pairs(
            pivot_distances, np.zeros(len(pivot_distances), int), 3
        ).T.tolist()
    }
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    assert candidate_pairs == set(
        map(tuple, np.argwhere(np.triu(lower_bounds <= 3, 1)).tolist())
    )
    assert (lower_bounds <= hamming_distances).all() and (
        lower_bounds[hamming_distances > 3] > 3
    ).mean() > 0.99


def test_empty_table(spark, few_tasks):
    assert group_by_simhash(with_simhash(documents(spark, []))).collect() == []


def test_duplicate_report_matches_brute_force_on_sample_data(
    spark, sample_source, few_tasks
):
    documents = pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: simhash(row["text"]) for row in documents}
    expected = hamming_components(fingerprints)
    actual = (
        jobs.simhash_duplicate_documents(spark, sample_source).drop("kept").collect()
    )
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", expected[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
