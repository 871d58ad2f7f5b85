"""Combine and compare the predictions of an ensemble's members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)


def soft_vote(
    df: DataFrame, sample_keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Average the members' ``scores`` per sample and predict the lowest class within ``tolerance`` of the top score."""
    class_scores = df.select(*sample_keys, posexplode("scores").alias("label", "score"))
    votes = class_scores.groupBy(*sample_keys, "label").agg(
        avg("score").alias("vote"), count("*").alias("members")
    )
    sample_votes = votes.groupBy(*sample_keys).agg(
        F.max("members").cast("int").alias("members"),
        collect_list(struct("label", "vote")).alias("votes"),
        F.max("vote").alias("probability"),
    )
    top_classes = F.filter(
        "votes", lambda entry: col("probability") - entry.vote <= tolerance
    )
    return sample_votes.select(
        *sample_keys,
        "members",
        array_min(top_classes).label.alias("predicted"),
        "probability",
    )


def member_agreement(df: DataFrame, by: Sequence[str], sample_key: str) -> DataFrame:
    """Compute agreement and correlation of the 0/1 ``predicted`` values for each ``model`` pair on shared samples.

    Samples are first counted by their full prediction pattern, so model pairs are generated once per distinct
    pattern instead of once per sample.
    """
    votes = df.groupBy(*by, sample_key).agg(
        sort_array(collect_list(struct("model", "predicted"))).alias("ballot")
    )
    pattern_counts = votes.groupBy(*by, "ballot").agg(count("*").alias("cases"))
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(ballot) AS (place, a)"
    ).selectExpr(
        *by, "cases", "a", "explode(slice(ballot, place + 2, size(ballot))) AS b"
    )
    contingency_counts = [
        expr(
            f"double(sum(IF(a.predicted = {a} AND b.predicted = {b}, cases, 0)))"
        ).alias(f"n{a}{b}")
        for a in (0, 1)
        for b in (0, 1)
    ]
    by_model_pair = pairs.groupBy(
        *by, col("a.model").alias("model_a"), col("b.model").alias("model_b")
    )
    marginal_product = "(n00 + n01) * (n10 + n11) * (n00 + n10) * (n01 + n11)"
    return by_model_pair.agg(F.sum("cases").alias("n"), *contingency_counts).selectExpr(
        *by,
        "model_a",
        "model_b",
        "n",
        "(n00 + n11) / n AS agreement",
        f"try_divide(n00 * n11 - n01 * n10, sqrt({marginal_product})) AS correlation",
    )
