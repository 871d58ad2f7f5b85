"""Test quality counts and scores against a Python reference, and filtering of documents outside the trusted set."""

import math
import re
import zlib
from collections import Counter

import pytest

from foldwright.llm.quality import LikelihoodRatioModel, score_quality
from foldwright.operators.frames import create_local_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_edge_case_rows,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_buckets(text):
    tokens = re.findall(r"\w+|[^\w\x20\x09-\x0D]+", text or "")
    return [
        zlib.crc32(ngram.encode()) % 10_000
        for ngram in tokens + list(map(" ".join, zip(tokens, tokens[1:])))
    ]


def test_counts_scores_and_filter_flags_match_reference(spark):
    clean_texts = [generate_text(i, 150) for i in range(300)]
    # Synthetic low-quality text: ordinary words separated by symbols.
    noisy_texts = [
        generate_text(-i, 150).replace(" ", ["$$$ ", " | ", "!! "][i % 3])
        for i in range(1, 31)
    ]
    repeated_ngram = "v w x y z"
    boundary_texts = [
        f"{repeated_ngram} {generate_text('gap', gap)} {repeated_ngram}"
        for gap in (40, 39)
    ] + [generate_text(1, 9), generate_text(1, 10)]
    rows = with_edge_case_rows(
        [
            *clean_texts,
            *noisy_texts,
            *boundary_texts,
            "a b\n\n\na b\n a b\na b",
            "la " * 12,
            generate_text("long", 30_000),
        ]
    )
    docs_df = documents(spark, rows)
    trusted_df = create_local_table(
        spark,
        [(doc_id,) for doc_id in [*range(150), 0, None, 777_777]],
        "doc_id bigint",
    )
    scored_df = score_quality(docs_df, LikelihoodRatioModel.fit(docs_df, trusted_df))

    raw_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text)
    )
    target_counts = Counter(
        bucket for text in clean_texts[:150] for bucket in reference_buckets(text)
    )
    raw_total = raw_counts.total()
    target_total = target_counts.total()
    ratios = {
        bucket: (target_counts[bucket] + 10)
        / (raw_counts[bucket] * target_total / raw_total + 10)
        for bucket in raw_counts
    }
    actual = collect_and_check_passthrough(scored_df, rows)
    for row in actual:
        expected = reference_counts(row.text or "")
        log_ratios = [
            math.log(ratios[bucket]) for bucket in reference_buckets(row.text)
        ]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == expected
        assert row.base_failed == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / max(1, len(log_ratios)), abs=1e-4
        )
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.25)
    rows_by_id = {row.doc_id: row for row in actual}
    assert [rows_by_id[doc_id].kept for doc_id in range(330)] == [True] * 300 + [
        False
    ] * 30
    assert [rows_by_id[doc_id].base_failed for doc_id in range(330, 334)] == [
        False,
        True,
        True,
        False,
    ]
    assert_no_python_udfs(scored_df)


def test_filters_on_counts_only_when_trusted_set_is_empty(spark):
    docs_df = documents(spark, [(1, generate_text(1, 50)), (2, "short")])
    scored_df = score_quality(
        docs_df, LikelihoodRatioModel.fit(docs_df, docs_df.limit(0))
    ).orderBy("doc_id")
    assert [(row.kept, row.log_ratio) for row in scored_df.collect()] == [
        (True, 0),
        (False, 0),
    ]
