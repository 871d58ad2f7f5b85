"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz et al. 2004).

Uses built-in Spark functions only.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.llm.text import (
    merge_columns,
    document_key,
    alias_columns,
    text_or_empty,
)
from foldwright.workspace import settings

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Number of times each subset halves the lexicon. Large subsets detect near-duplicates; small ones tolerate heavy edits.
SUBSET_HALVINGS = tuple(halvings for halvings in range(1, 9) for _ in range(4))
_SEPARATOR = "."
# Exploded terms are about 20x the size of the compressed text. Keep partitions small enough to sort without spilling.
_COLLECT_TERMS_CONF = {"spark.sql.files.maxPartitionBytes": 16 << 20}


@dataclass(frozen=True)
class Lexicon:
    """Term hashes with a ``rank``: 0 for primary terms and the document frequency for secondary terms."""

    terms: MaterializedTable

    @property
    def rows(self) -> int:
        """The number of primary terms."""
        return self.terms.frame.filter("rank = 0").count()


def fit_lexicon(
    documents_df: DataFrame,
    idf_range: tuple[float, float] = (2.0, 10.0),
    min_doc_freq: int = 3,
    common_term_threshold: float = 0.75,
) -> Lexicon:
    """Fit a lexicon in which terms with an IDF in ``idf_range`` are primary and more frequent terms are secondary.

    Terms are lowercased runs of letters and digits, and IDF is ``ln(rows / rows with the term)``. The range excludes
    stop words and rare terms such as typos; in a small corpus, ``min_doc_freq`` excludes the latter. Every row is
    counted, and null texts are treated as empty.

    A large cluster of exact or near-duplicates inflates the frequency of its own terms. A term is therefore also
    primary if it is too common only because of documents whose fraction of too-common terms exceeds
    ``common_term_threshold``. A threshold of 1 disables this correction.
    """
    num_docs, (min_idf, max_idf) = documents_df.count(), idf_range
    idf = log(lit(num_docs) / col("count"))
    with ScratchSpace() as scratch:
        doc_freqs_df = _extract_terms(documents_df).groupBy("term").count()
        vocabulary_df = scratch.store(
            doc_freqs_df.filter((idf <= max_idf) & (col("count") >= min_doc_freq))
        ).frame
        common_docs = _find_common_term_documents(
            documents_df,
            scratch.store(vocabulary_df.filter(idf < min_idf)),
            common_term_threshold,
            scratch,
        )
        joined_df, doc_match = common_docs.lookup(
            documents_df, document_key(), hot_keys=False
        )
        common_doc_freqs = scratch.store(
            _extract_terms(joined_df.filter(doc_match.exists)).groupBy("term").count()
        )

        joined_df, term_match = common_doc_freqs.lookup(
            vocabulary_df, {"term": "term"}, hot_keys=False
        )
        adjusted_freq = col("count") - coalesce(term_match["count"], lit(0))
        is_primary = (idf >= min_idf) | (
            adjusted_freq
            <= (num_docs - common_docs.totals["copies"]) * math.exp(-min_idf)
        )
        return Lexicon(
            MaterializedTable.of(
                joined_df.select(
                    "term", when(is_primary, 0).otherwise(col("count")).alias("rank")
                )
            )
        )


def with_fingerprints(
    documents_df: DataFrame,
    lexicon: Lexicon,
    halvings: Sequence[int] = SUBSET_HALVINGS,
    seed: int = 0,
    min_terms: int = 5,
) -> DataFrame:
    """Add a ``fingerprint`` column: hashes of each text's sorted primary terms and of random subsets of them.

    A text with fewer than ``min_terms`` primary terms is backfilled with its rarest secondary terms; a text with
    neither kind uses all its terms. Only a text with no terms falls back to a hash of the text itself. Nulls are
    treated as empty. ``fingerprint_basis`` records which case applied: 'primary', 'secondary', 'unlisted' or 'text'.

    Hashes are hexadecimal and dot-separated; a subset with none of the text's terms leaves its field empty. For a
    given lexicon, identical texts have identical fingerprints regardless of ID. Texts are never truncated, empty
    input produces empty output, and existing columns with the same name as an output column are replaced.
    """
    signatures = compute_subset_hashes(documents_df, lexicon, halvings, seed, min_terms)
    joined_df, match = signatures.lookup(documents_df, document_key(), hot_keys=False)
    fingerprint = format_fingerprint(match["hashes"], match.key("variant"), halvings)
    basis = coalesce(match["basis"], lit("text"))
    return joined_df.select(
        *merge_columns(documents_df, fingerprint=fingerprint, fingerprint_basis=basis)
    )


def compute_subset_hashes(
    documents_df: DataFrame,
    lexicon: Lexicon,
    halvings: Sequence[int] = SUBSET_HALVINGS,
    seed: int = 0,
    min_terms: int = 5,
) -> MaterializedTable:
    """Compute compact fingerprints (``hashes``, ``basis``) for texts with any terms, keyed by :func:`document_key`."""
    hashes = _hash_subsets(halvings, seed).alias("hashes")
    joined_df, entry = lexicon.terms.lookup(
        _extract_terms(documents_df), {"term": "term"}
    )
    primary_terms = sort_array(
        collect_set(when(entry["rank"] == 0, col("term")))
    ).alias("terms")
    is_short = (size("terms") < max(min_terms, 1)).alias("is_short")
    # Drop non-primary terms before the aggregation sorts them. Keep each text's first term so that no text is lost.
    primary_terms_df = (
        joined_df.filter((entry["rank"] == 0) | (col("place") == 0))
        .groupBy("doc", "variant")
        .agg(primary_terms)
    )
    with ScratchSpace() as scratch, settings(
        documents_df.sparkSession, _COLLECT_TERMS_CONF
    ):
        # Few texts need non-primary terms, so collect those in a second pass over only the affected texts.
        primary_hashes = scratch.store(
            primary_terms_df.select("doc", "variant", is_short, hashes)
        )
        short_docs = scratch.store(
            primary_hashes.frame.filter("is_short").select("doc", "variant")
        )
        joined_df, match = short_docs.lookup(
            documents_df, document_key(), hot_keys=False
        )
        backfilled_df = _backfill_terms(
            joined_df.filter(match.exists), lexicon, min_terms
        )
        primary_only_df = (
            primary_hashes.frame.filter("NOT is_short")
            .drop("is_short")
            .withColumn("basis", lit("primary"))
        )
        return MaterializedTable.of(
            primary_only_df.union(
                backfilled_df.select("doc", "variant", hashes, "basis")
            )
        )


def format_fingerprint(
    hashes: Column, variant: Column, halvings: Sequence[int] = SUBSET_HALVINGS
) -> Column:
    """Format hashes from :func:`compute_subset_hashes` as a fingerprint, using the key's ``variant`` if they are null."""
    fallback = array(variant, *[lit(None)] * len(halvings))
    return array_join(
        transform(coalesce(hashes, fallback), lambda value: lower(F.hex(value))),
        _SEPARATOR,
        "",
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints, ignoring subsets that are empty for both texts."""
    hash_arrays = [
        split(fingerprint, f"[{_SEPARATOR}]") for fingerprint in (left, right)
    ]
    match_flags = array_compact(
        zip_with(*hash_arrays, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    return try_divide(
        array_size(array_remove(match_flags, False)), array_size(match_flags)
    )


def _extract_terms(documents_df: DataFrame) -> DataFrame:
    """Explode each row into its distinct ``term`` hashes, with each term's index (``place``) and the document key."""
    distinct_terms = array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(TERM_PATTERN), 0)
    )
    keyed_df = documents_df.select(*alias_columns(document_key()), "text")
    terms_df = keyed_df.select(
        "doc", "variant", posexplode(distinct_terms).alias("place", "term")
    )
    return terms_df.withColumn("term", xxhash64("term"))


def _backfill_terms(
    documents_df: DataFrame, lexicon: Lexicon, min_terms: int
) -> DataFrame:
    """Backfill and sort ``terms`` for texts with too few primary terms. ``basis`` is the last term category used."""
    joined_df, entry = lexicon.terms.lookup(
        _extract_terms(documents_df), {"term": "term"}
    )
    term_sets_df = joined_df.groupBy("doc", "variant").agg(
        collect_set(when(entry["rank"] == 0, col("term"))).alias("primary"),
        collect_set(when(entry["rank"] > 0, struct(entry["rank"], "term"))).alias(
            "secondary"
        ),
        collect_set(when(~entry.exists, col("term"))).alias("unknown"),
    )
    backfilled_terms = concat(
        "primary",
        F.slice(sort_array("secondary")["term"], 1, min_terms - size("primary")),
    )
    selected_terms = when(
        size("primary") + size("secondary") == 0, col("unknown")
    ).otherwise(backfilled_terms)
    basis = (
        when(size("secondary") > 0, "secondary")
        .when(size("primary") > 0, "primary")
        .otherwise("unlisted")
    )
    return term_sets_df.select(
        "doc",
        "variant",
        sort_array(selected_terms).alias("terms"),
        basis.alias("basis"),
    )


def _find_common_term_documents(
    documents_df: DataFrame,
    common_terms: MaterializedTable,
    common_term_threshold: float,
    scratch: ScratchSpace,
) -> MaterializedTable:
    """Return the keys of documents whose common-term fraction exceeds the threshold. ``copies`` is their row count."""
    joined_df, entry = common_terms.lookup(
        _extract_terms(documents_df), {"term": "term"}
    )
    fractions_df = joined_df.groupBy("doc", "variant").agg(
        avg(entry.exists.cast("int")).alias("share"),
        count_if(col("place") == 0).alias("copies"),
    )
    return scratch.store(
        fractions_df.filter(col("share") > common_term_threshold).drop("share"),
        copies=col("copies"),
    )


def _hash_subsets(halvings: Sequence[int], seed: int) -> Column:
    """Hash ``terms`` and its subsets. Each subset holds the terms whose hash matches a random masked bit pattern."""
    rng = random.Random(seed)

    def sample_subset(num_bits: int) -> Column:
        mask = sum(1 << bit for bit in rng.sample(range(63), num_bits))
        bit_pattern = rng.getrandbits(63) & mask
        return F.filter("terms", lambda term: term.bitwiseAND(mask) == bit_pattern)

    hashes = array(
        xxhash64("terms"), *[xxhash64(sample_subset(num_bits)) for num_bits in halvings]
    )
    return transform(hashes, lambda value: when(value != xxhash64(array()), value))
