"""Score document quality with count-based heuristics and similarity to trusted text. Uses built-in functions only.

The similarity is a log-likelihood ratio of two multinomials over hashed n-grams (Xie et al. 2023).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldwright.llm.stored import ScratchSpace, temp_column_name
from foldwright.llm.text import (
    merge_columns,
    bind,
    has_word,
    alias_columns,
    int_array_literal,
    text_or_empty,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# Matches runs of letters and digits, or runs of other non-whitespace characters.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
# Log ratios are quantised to integer multiples of this, so their sums don't depend on summation order.
_SCORE_RESOLUTION = 1e-4
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log ratio of each hash bucket's probability in trusted text to its probability in the whole corpus."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        num_buckets: int = 10_000,
        smoothing: float = 10.0,
    ) -> LikelihoodRatioModel:
        """Fit the model in one scan, counting unigrams and bigrams in all documents and those with a trusted ``doc_id``.

        Corpus counts are scaled to the size of the trusted text, and a pseudocount of ``smoothing`` is added to both
        in each bucket. Sparse buckets therefore have a ratio near 1, and with no trusted text all ratios are 1.
        Null, duplicate and unknown ids in ``trusted_ids`` have no effect.
        """
        with ScratchSpace() as scratch:
            trusted = scratch.store(trusted_ids.select("doc_id").distinct())
            joined, trusted_match = trusted.lookup(
                documents.select("doc_id", "text"), {"doc_id": "doc_id"}
            )
            tokenized = joined.select(
                trusted_match.exists.alias("trusted"), _tokenize().alias("tokens")
            )
            token_pairs = inline(
                arrays_zip("tokens", _next_tokens(col("tokens")))
            ).alias("token", "next")
            ngram_bucket = explode(
                array(*_ngram_buckets(col("token"), col("next"), num_buckets))
            ).alias("bucket")
            ngrams = (
                tokenized.select("trusted", token_pairs)
                .select("trusted", ngram_bucket)
                .filter("bucket IS NOT NULL")
            )
            counts = (
                ngrams.groupBy("bucket")
                .agg(F.count("*"), count_if("trusted"))
                .collect()
            )

        corpus_total, trusted_total = (
            sum(row[column] for row in counts) for column in (1, 2)
        )
        weights = [0] * num_buckets
        for bucket, corpus_count, trusted_count in counts:
            ratio = (trusted_count + smoothing) / (
                corpus_count * trusted_total / corpus_total + smoothing
            )
            weights[bucket] = round(math.log(ratio) / _SCORE_RESOLUTION)
        return cls(tuple(weights))

    def score(self) -> Column:
        """Return the mean log ratio of the n-grams in ``text``, or 0 if there are none."""
        weights = int_array_literal(self.weights)
        zero = lit(0).cast("bigint")

        def score_token(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, len(self.weights))
            return weights[unigram] + coalesce(weights[bigram], zero)

        def compute_mean(tokens: Column) -> Column:
            total = aggregate(
                zip_with(tokens, _next_tokens(tokens), score_token),
                zero,
                lambda acc, x: acc + x,
            )
            return total * _SCORE_RESOLUTION / greatest(2 * size(tokens) - 1, lit(1))

        return bind(_tokenize(), compute_mean)


def score_quality(
    documents: DataFrame, model: LikelihoodRatioModel, threshold: float = -0.25
) -> DataFrame:
    """Add quality metrics, a score and filter flags to every row, without a shuffle. Null text is treated as empty.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    * ``n_repeat_words``: words in five-word windows that occur more than once in the text, compared by 64-bit hash
    * ``base_failed``: fewer than ten words, or over 20% of them in repeated windows
    * ``log_ratio``: the model's score, in nats per n-gram
    * ``kept``: the base rules pass and the score is at least the threshold

    Text similar to the trusted text scores 0 or slightly higher, depending on how much of the corpus is low quality;
    the default threshold allows for noise in short documents. Texts are never truncated, and duplicate rows get the
    same result. Empty input returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    metrics_col = temp_column_name()
    # Emitting the metrics through explode stops a downstream filter from recomputing them for each predicate.
    metrics = transform(
        array(words(text_or_empty())),
        lambda doc_words: _compute_quality_metrics(doc_words, model),
    )
    with_metrics = documents.select("*", explode(metrics).alias(metrics_col))
    counts = {
        metric: col(metrics_col)[metric].cast("bigint") for metric in _COUNT_COLUMNS
    }
    score = col(metrics_col)["log_ratio"]
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= threshold),
        "log_ratio": score,
    }
    return with_metrics.select(*merge_columns(documents, **counts, **result_cols))


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _ngram_buckets(token: Column, next_token: Column, num_buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram that start at a token. The last token's bigram is null."""
    return [
        crc32(ngram) % num_buckets
        for ngram in (token, concat(token, lit(" "), next_token))
    ]


def _compute_quality_metrics(doc_words: Column, model: LikelihoodRatioModel) -> Column:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), has_word)
    metrics = {
        "n_words": size(doc_words),
        "word_chars": length(concat_ws("", doc_words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind(
            lines, lambda doc_lines: size(doc_lines) - size(array_distinct(doc_lines))
        ),
        "n_repeat_words": _count_repeated_words(doc_words),
        "log_ratio": model.score(),
    }
    return struct(*alias_columns(metrics))


def _count_repeated_words(doc_words: Column) -> Column:
    def hash_window(last_word: Column, start: Column) -> Column:
        return xxhash64(
            *[doc_words[start + offset] for offset in range(REPEAT_WINDOW - 1)],
            last_word,
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda window_hash, start: struct(
                window_hash.alias("window"), start.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind(bind(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return bind(
        transform(F.slice(doc_words, REPEAT_WINDOW, size(doc_words)), hash_window),
        count_from_hashes,
    )
