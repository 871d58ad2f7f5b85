"""Test exact substring deduplication against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm.repeats import remove_repeated_substrings
from foldwright.llm.suffixes import SuffixOps, multikey_quicksort
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)

pytestmark = pytest.mark.usefixtures("few_tasks")


def brute_force_masks(texts, min_length):
    seen, masks = set(), []
    for text in texts:
        masks.append(np.zeros(len(text), bool))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                masks[-1][start : start + min_length] = True
            seen.add(text[start : start + min_length])
    return masks


def runs(mask):
    return [
        tuple(pair)
        for pair in np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ]


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = collect_and_check_passthrough(
        remove_repeated_substrings(documents(spark, rows), min_length, **options), rows
    )
    distinct_rows = list(dict.fromkeys(rows))
    masks = dict(
        zip(
            distinct_rows,
            brute_force_masks(
                [(text or "").encode() for _, text in distinct_rows], min_length
            ),
        )
    )
    for row in actual:
        mask, text_bytes = masks[row.doc_id, row.text], (row.text or "").encode()
        retained_segments = [text_bytes[start:end] for start, end in runs(~mask)]
        assert [tuple(span) for span in row.removed_spans] == runs(mask)
        assert row.kept_bytes == b"".join(retained_segments)
        assert row.kept_text == (
            row.text
            and "".join(
                segment.decode(errors="ignore") for segment in retained_segments
            )
        )


@given(st.lists(st.text("\0aÿ", min_size=11, max_size=11)))
def test_multikey_quicksort_sorts(strings):
    rows = np.array(
        [list(string.encode("latin-1")) for string in strings], np.uint8
    ).reshape(-1, 11)
    assert [strings[i] for i in multikey_quicksort(rows)] == sorted(strings)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"ab" * 9, b"the same long phrase"])
        ).map(b"".join),
        min_size=1,
    ),
    st.sampled_from([1, 5, 16, 17, 40]),
)
def test_single_bucket_repeats_match_brute_force(texts, min_length):
    suffix_ops = SuffixOps(min_length)
    text_indices = np.arange(len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    suffix_batches = suffix_ops.of(
        data,
        offsets,
        doc=text_indices - 1,
        variant=text_indices,
        start=0 * text_indices,
    )
    pooled_suffixes, known_repeats = suffix_ops.pool(
        np.concatenate([np.empty(0, suffix_ops.dtype), *suffix_batches])
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for _, text_index, start, end in [
        *known_repeats,
        *suffix_ops.repeats(pooled_suffixes),
    ]:
        masks[text_index][start:end] = True
    assert list(map(runs, masks)) == list(
        map(runs, brute_force_masks(texts, min_length))
    )


def test_repeats_match_brute_force(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    digits = "".join(map(str, range(200)))
    texts = [
        f"{generate_text(n, 10)} {apply_random_edits(passage, n, n % 4)} {generate_text(-n, 5)}"
        for n in range(40)
    ]
    texts += [
        f"<{digits[:99]}>",
        f"[{digits[:99]}]",
        f"<{digits[200:300]}>",
        f"[{digits[200:300]}]",
    ]
    texts += [
        f"é{digits[300:400]}é",
        f"©{digits[300:400]}è",
        passage[:70],
        passage[70:140],
    ]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows(
            [*texts, long_text, apply_random_edits(long_text, 1, 300), "spam " * 500]
        ),
        100,
    )


def test_large_scale_plan_matches_brute_force(spark, as_if_huge):
    passage = generate_text("passage", 60)
    assert_matches_brute_force(
        spark,
        with_edge_case_rows(apply_random_edits(passage, n, n % 4) for n in range(40)),
        100,
    )


def test_detects_frequent_substring_across_buckets_and_passes(spark):
    rows = [
        (doc_id, f"{doc_id:03}a line that every text has{doc_id:03}")
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 24, bucket_bytes=500, most_buckets=10)
