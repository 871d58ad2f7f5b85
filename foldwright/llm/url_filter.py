"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier when none match."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from foldwright.llm.stored import temp_column_name
from foldwright.llm.text import merge_columns, text_or_empty

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty without ``://``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the hashed n-grams of host and path, or a fixed probability if there is no model."""

    model: LogisticRegressionModel | None
    fixed_probability: float = 0.0

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_rows: int = 20_000,
        num_features: int = 1 << 16,
        reg_param: float = 1e-4,
    ) -> UrlClassifier:
        """Train on distinct rows of ``url`` and a boolean ``blocked``, sampling at most ``max_rows`` by hash.

        Rows with nulls are dropped, and class weights are balanced. If only one class is present, that class is
        always predicted; with no rows, nothing is blocked.
        """
        valid_df = (
            labeled_df.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample_df = (
            valid_df.orderBy(xxhash64("url"), "url", "label").limit(max_rows).persist()
        )
        try:
            counts = dict(sample_df.groupBy("label").count().collect())
            if len(counts) < 2:
                return cls(None, max(counts, default=0.0))
            weighted_df = sample_df.withColumn(
                "weight", when(col("label") == 1, counts[0] / counts[1]).otherwise(1.0)
            )
            estimator = LogisticRegression(
                regParam=reg_param, standardization=False, weightCol="weight", tol=1e-4
            )
            return cls(
                estimator.fit(
                    _with_ngram_features(weighted_df, num_features, "features")
                )
            )
        finally:
            sample_df.unpersist()

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the ``block_probability`` of every row's ``url``."""
        if self.model is None:
            return pages.withColumn("block_probability", lit(self.fixed_probability))
        features_col = temp_column_name()
        probability_col = temp_column_name()
        model = (
            self.model.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        model = model.setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(
            _with_ngram_features(pages, model.numFeatures, features_col)
        )
        return scored.select(
            *merge_columns(
                pages, block_probability=vector_to_array(col(probability_col))[1]
            )
        )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row, without a shuffle.

    The longest matching rule applies, with ties broken by list order. If no rule matches, ``rule`` is null
    and the URL is blocked if its probability exceeds the threshold. A null URL has an empty host and path.
    URLs are never truncated, and duplicate rows get the same result. Empty input produces empty output, and existing
    output columns are replaced.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {', '.join(sorted(unknown))}")
    url = text_or_empty("url")
    scored = classifier.score(
        pages.select(
            *merge_columns(pages, host=extract_host(url), path=extract_path(url))
        )
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule[1]))
        return in_domain & col("path").startswith(rule[2])

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = get(
        F.filter(
            lit([list(rule) for rule in sorted_rules]).cast("array<array<string>>"),
            matches_rule,
        ),
        0,
    )
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        *merge_columns(
            scored,
            rule=concat(best_match[1], best_match[2]),
            verdict=coalesce(best_match[0], predicted),
        )
    )


def _with_ngram_features(
    pages: DataFrame, num_features: int, output_col: str
) -> DataFrame:
    """Add an L2-normalized vector of hashed n-grams. Host and path get boundary markers and separate prefixes."""

    def extract_ngrams(prefix: str, url_part: Column) -> Column:
        padded = concat(lit("^"), url_part, lit("$"))
        # Each match consumes one code point so that the next can't start inside a surrogate pair.
        matches = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in NGRAM_LENGTHS
        ]
        return transform(concat(*matches), lambda ngram: concat(lit(prefix), ngram))

    url = text_or_empty("url")
    ngrams_col = temp_column_name()
    hashed_col = temp_column_name()
    df = pages.withColumn(
        ngrams_col,
        concat(
            extract_ngrams("h", extract_host(url)),
            extract_ngrams("p", extract_path(url)),
        ),
    )
    df = HashingTF(
        numFeatures=num_features, binary=True, inputCol=ngrams_col, outputCol=hashed_col
    ).transform(df)
    return (
        Normalizer(inputCol=hashed_col, outputCol=output_col)
        .transform(df)
        .drop(ngrams_col, hashed_col)
    )
