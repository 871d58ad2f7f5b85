"""Tests for the I-Match lexicon against reference document frequencies, and for fingerprint sensitivity to edits."""

import math
import random
import re
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import avg

from foldwright.llm.fingerprints import (
    SUBSET_HALVINGS,
    fit_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from foldwright.operators.frames import create_local_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_edge_case_rows,
)

pytestmark = pytest.mark.usefixtures("few_tasks")


def test_fingerprints_depend_on_terms_in_idf_range(spark):
    rng = random.Random(0)
    word_lists = [[f"w{rng.randrange(2000)}" for _ in range(100)] for _ in range(200)]
    texts = [f"the {' '.join(words)}" for words in word_lists]
    reworded = [
        f"{', '.join(reversed(words)).upper()} typo{i}"
        for i, words in enumerate(word_lists[:40])
    ]
    edited = [" ".join(words[1:]) for words in word_lists[:40]]
    half_replaced = [
        " ".join(words[:50] + other[:50])
        for words, other in zip(word_lists, word_lists[100:140])
    ]
    rows = with_edge_case_rows(
        [*texts, *reworded, *edited, *half_replaced, generate_text("long", 30_000)]
    )
    lexicon = fit_lexicon(documents(spark, rows))
    result_df = with_fingerprints(documents(spark, rows), lexicon)
    fingerprints = {
        row.text: row.fingerprint
        for row in collect_and_check_passthrough(result_df, rows)
    }

    terms = {text: set(re.findall(r"\w+", (text or "").lower())) for _, text in rows}
    doc_freqs = Counter(term for _, text in rows for term in terms[text])
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if count >= 3 and math.log(len(rows) / count) >= 2
    }
    assert lexicon.rows == len(lexicon_terms) and "the" not in lexicon_terms
    dedup_keys = {
        text: frozenset(terms[text] & lexicon_terms) or text or ""
        for text in fingerprints
    }
    assert len(
        {(dedup_keys[text], fingerprints[text]) for text in fingerprints}
    ) == len(set(dedup_keys.values()))
    assert len(set(fingerprints.values())) == len(set(dedup_keys.values()))

    variants = {
        "reworded": reworded,
        "touched": edited,
        "halved": half_replaced,
        "unrelated": texts[40:80],
    }
    pairs = [
        (kind, fingerprints[a], fingerprints[b])
        for kind, others in variants.items()
        for a, b in zip(texts, others)
    ]
    pairs += [
        ("empty", fingerprints[""], fingerprints[None]),
        ("short", fingerprints[""], fingerprints["One"]),
    ]
    pairs_df = create_local_table(spark, pairs, "kind string, a string, b string")
    means = dict(
        pairs_df.groupBy("kind").agg(avg(fingerprint_similarity("a", "b"))).collect()
    )
    assert means["reworded"] == means["empty"] == 1 and means["short"] == 0
    assert means["touched"] > 0.7 and 0.2 > means["halved"] > 0.02 > means["unrelated"]
    assert_no_python_udfs(result_df)


def reference_subset_hashes(terms):
    """Compute the expected hash of each term subset.

    This mirrors Spark, which hashes an array by seeding each element's hash with that of the preceding elements.
    """
    hashes = sorted(
        (xxhash.xxh64_intdigest(term.encode(), 42) for term in terms),
        key=lambda value: value ^ 1 << 63,
    )
    rng, subsets = random.Random(0), [hashes]
    for n_bits in SUBSET_HALVINGS:
        mask = sum(1 << bit for bit in rng.sample(range(63), n_bits))
        target_bits = rng.getrandbits(63) & mask
        subsets.append([value for value in hashes if value & mask == target_bits])

    def update_hash(seed, value):
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    return [
        f"{reduce(update_hash, subset, 42):x}" if subset else "" for subset in subsets
    ]


def test_large_scale_plan_matches_reference_hashes_and_similarity(spark, as_if_huge):
    # Synthetic words. Adjacent texts share most of their words, and one word appears in every text.
    texts = [
        ["the", *(f"w{3 * i + offset}" for offset in range(24))] for i in range(80)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    fingerprints = dict(
        with_fingerprints(docs_df, fit_lexicon(docs_df))
        .select("doc_id", "fingerprint")
        .collect()
    )

    doc_freqs = Counter(term for words in texts for term in words)
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if count >= 3 and math.log(len(texts) / count) >= 2
    }
    expected = [
        reference_subset_hashes(lexicon_terms.intersection(words)) for words in texts
    ]
    assert fingerprints == dict(enumerate(map(".".join, expected)))
    pairs_df = create_local_table(
        spark,
        [(doc_id, fingerprints[40], fingerprints[doc_id]) for doc_id in fingerprints],
        "id int, a string, b string",
    )
    for doc_id, similarity in pairs_df.select(
        "id", fingerprint_similarity("a", "b")
    ).collect():
        matches = [a == b for a, b in zip(expected[40], expected[doc_id]) if a or b]
        assert similarity == pytest.approx(sum(matches) / len(matches))


def mean_similarity(spark, texts, pairs):
    """Return the mean fingerprint similarity per kind of (kind, text, text), using a lexicon fitted on ``texts``."""
    lexicon = fit_lexicon(documents(spark, list(enumerate(texts))))
    docs_df = documents(
        spark, list(enumerate({text for _, *pair in pairs for text in pair}))
    )
    fingerprints = dict(
        with_fingerprints(docs_df, lexicon).select("text", "fingerprint").collect()
    )
    fingerprint_pairs = [
        (kind, fingerprints[a], fingerprints[b]) for kind, a, b in pairs
    ]
    pairs_df = create_local_table(
        spark, fingerprint_pairs, "kind string, a string, b string"
    )
    return dict(
        pairs_df.groupBy("kind").agg(avg(fingerprint_similarity("a", "b"))).collect()
    )


def test_near_duplicates_remain_similar_when_they_are_a_third_of_the_corpus(spark):
    # Synthetic words and edits.
    rng = random.Random(1)
    base, *others = [
        ["the", "of", *(f"w{rng.randrange(2000)}" for _ in range(100))]
        for _ in range(201)
    ]
    near_duplicates = [
        [*base[:index], f"w{rng.randrange(2000)}", *base[index + 1 :]]
        for index in range(2, 102)
    ]
    variants = {
        "recased": [[f"{word.upper()}," for word in base]],
        "without_common_words": [base[2:]],
        "touched": near_duplicates,
        "halved": [base[:52] + other[:52] for other in others[:40]],
        "unrelated": others[:40],
    }
    pairs = [
        (kind, " ".join(base), " ".join(words))
        for kind, texts in variants.items()
        for words in texts
    ]
    means = mean_similarity(spark, map(" ".join, near_duplicates + others), pairs)
    assert means["recased"] == means["without_common_words"] == 1
    assert means["touched"] > 0.7 and 0.2 > means["halved"] > 0.02 > means["unrelated"]


def test_texts_without_primary_terms_fall_back_to_other_terms(spark):
    # Synthetic words: the common ones appear in every text, the unknown ones in none.
    common = "a b c d e f g h"
    unknown = "q r s t u v x y"
    texts = [
        f"{common} {' '.join(f'w{(i + offset) % 100}' for offset in range(8))}"
        for i in range(100)
    ]
    pairs = [
        ("common", common, f"{common.upper()}! typo"),
        ("unknown", unknown, f"{unknown.upper()}!"),
        ("touched", common, f"{common} w1"),
        ("unrelated", common, unknown),
    ]
    means = mean_similarity(spark, texts, pairs)
    assert (
        means["common"] == means["unknown"] == 1 > means["touched"] > 0.2
        and means["unrelated"] == 0
    )


def test_reports_fingerprint_basis_for_every_row(spark):
    corpus = [
        *["one two three four five the"] * 3,
        *[f"the rare{i}" for i in range(40)],
    ]
    lexicon = fit_lexicon(documents(spark, list(enumerate(corpus))))
    expected = {
        "one two three four five the": "primary",
        "one rare1": "primary",
        "one the": "secondary",
        "the rare1": "secondary",
        "rare1 unseen": "unlisted",
        "?!": "text",
        None: "text",
    }
    result_df = with_fingerprints(documents(spark, list(enumerate(expected))), lexicon)
    assert dict(result_df.select("text", "fingerprint_basis").collect()) == expected


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        with_fingerprints(
            documents(spark, []), fit_lexicon(documents(spark, []))
        ).count()
        == 0
    )
