"""Test URL rules on handwritten cases and the classifier on held-out URLs."""

import re
from itertools import product

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import lit

from foldwright.llm import url_filter
from foldwright.llm.stored import MaterializedTable
from foldwright.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from foldwright.operators.frames import create_local_table
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
]
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.NET/en/É?x=/de/",
        "www.example.net",
        "/en/É",
        "example.net/en/",
        ALLOW,
    ),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", BLOCK),
    ("http://example.com/de/#top", "example.com", "/de/", "example.com/de/", BLOCK),
    ("http://example.com/DE/", "example.com", "/DE/", None, ALLOW),
    ("http://example.net?to=http://b.net/", "example.net", "", None, ALLOW),
    ("http://É.internet/", "É.internet", "/", None, ALLOW),
    ("example.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_local_table(
        spark, [case[:1] for case in CASES], "url string"
    ).withColumn("host", lit(1))
    classified_df = classify_urls(
        pages_df,
        UrlClassifier.fit(create_local_table(spark, [], LABELLED_SCHEMA)),
        RULES,
    )
    assert (
        list(
            map(
                tuple,
                classified_df.select(
                    "url", "host", "path", "rule", "verdict"
                ).collect(),
            )
        )
        == CASES
    )
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages_df, UrlClassifier(None), [Rule("maybe", "net")])


def test_rules_match_brute_force_and_break_ties_by_order(spark):
    # Synthetic URLs. The last two rules have the same length as "org/fr/" and match some of the same URLs.
    rules = [
        *RULES,
        Rule(ALLOW, "org", "/fr/"),
        Rule(BLOCK, "a.org", "/f"),
        Rule(BLOCK, "ab.org", "/"),
    ]
    hosts = [
        "org",
        "a.org",
        "AB.org",
        "borg",
        "x.example.net",
        "xexample.net",
        "example.com",
        "net.example",
        "",
    ]
    urls = map(
        "".join,
        product(
            ["http://", "x"],
            hosts,
            ["", "/", "/fr", "/fr/x", "/en/", "/de/1"],
            ["", "?/fr/"],
        ),
    )
    classified_df = classify_urls(
        create_local_table(spark, [(url,) for url in urls], "url string"),
        UrlClassifier(None),
        rules,
    )
    for row in classified_df.collect():
        url_match = re.search("://([^/?#]*)([^?#]*)", row.url)
        host, path = (url_match[1].lower(), url_match[2]) if url_match else ("", "")
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected = (
            (longest_rule.host + longest_rule.path, longest_rule.verdict)
            if longest_rule
            else (None, ALLOW)
        )
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected)


def test_classifier_learns_from_hosts_and_paths(spark):
    # Synthetic URLs; 20% contain a spam keyword in the host or path.
    def make_url(i):
        host = "-casino" if i % 10 == 0 else ""
        path = "cheap-pills/" if i % 10 == 1 else ""
        return f"https://{generate_text(i, 1)}{host}.example.org/{path}{generate_text(-i, 1)}"

    # Materializing a table must leave the session usable by pyspark.ml.
    assert MaterializedTable.of(spark.range(3)).rows == 3
    rows = [(make_url(i), i % 10 < 2) for i in range(1000)]
    classifier = UrlClassifier.fit(
        create_local_table(
            spark, [*rows[:500], (None, True), ("x", None)], LABELLED_SCHEMA
        ),
        300,
        4096,
    )
    holdout_df = create_local_table(
        spark,
        [*rows[500:], (None, False), (f"http://a/{'b' * 100_000}", False)],
        LABELLED_SCHEMA,
    )
    classified_df = classify_urls(
        holdout_df.withColumns({"features": lit(1), "probability": lit(2)}), classifier
    )
    assert (
        sum(
            (row.verdict == BLOCK) == row.blocked and row.features == 1
            for row in classified_df.collect()
        )
        >= 490
    )
    assert classify_urls(holdout_df.limit(0), classifier, RULES).count() == 0


def test_classifier_trained_on_single_class_predicts_that_class(spark):
    labelled_df = create_local_table(
        spark, [("http://a.example/", True)], LABELLED_SCHEMA
    )
    assert (
        classify_urls(labelled_df, UrlClassifier.fit(labelled_df)).first().verdict
        == BLOCK
    )


def test_features_are_hashed_code_point_ngrams(spark):
    pages_df = create_local_table(spark, [("http://A🙂bc/🙂x?y",)], "url string")
    hashing_tf = HashingTF(numFeatures=1 << 20)
    url_parts = {"h": "^a🙂bc$", "p": "^/🙂x$"}
    ngrams = [
        tag + s[start : start + n]
        for tag, s in url_parts.items()
        for n in (3, 4, 5)
        for start in range(len(s) - n + 1)
    ]
    actual = (
        url_filter._with_ngram_features(pages_df, 1 << 20, "features").first().features
    )
    assert actual.indices.tolist() == sorted(set(map(hashing_tf.indexOf, ngrams)))
