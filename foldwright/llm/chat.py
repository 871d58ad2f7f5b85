"""Turn conversations into training examples, one per assistant reply. Uses built-in functions only."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from foldwright.llm.stored import MaterializedTable
from foldwright.llm.text import bind, text_or_empty
from foldwright.operators.ordering import running_totals
from foldwright.session import rows_per_task

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_MAX_TASKS = 20_000


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no control string is left in a text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_replies(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """From rows of conv_id, turn, role and text, make an example of every reply with all the turns before it.

    Returns ``conv_id``, ``n_turns``, ``is_last`` (no turn follows), the formatted ``text``, and ``loss_start`` (from 0)
    and ``loss_length``: the code points of the example's last reply, the only trainable part. A turn is formatted as
    ``TURN_START``, the percent-encoded role, a line feed, the escaped text and ``TURN_END``. With
    ``keep_unanswered``, a conversation that doesn't end with a reply also appears whole, with nothing trainable.

    Null roles and texts count as empty. Turns go by number, null last, then by role and text; repeated rows stay.
    Rows without ``conv_id`` are one conversation. Since its last example holds all of it, a conversation must fit
    in one value, and its examples grow with the square of its length; those of a long one are made by many tasks.
    Other columns are dropped, and an empty table stays empty.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    parts = turns.select("conv_id", "turn", role, text).withColumn(
        "is_reply", col("role") == trainable_role
    )
    limit = rows_per_task(turns.sparkSession)
    key = xxhash64("conv_id")
    # The hash also stands for a null id, and decides only which plan a conversation takes.
    sizes = parts.groupBy(key.alias("key")).count()
    long = MaterializedTable.of(
        sizes.filter(col("count") > math.isqrt(limit)), work=F.pow("count", 2)
    )
    if long.rows:
        joined, found = long.lookup(parts, {"key": key})
        cores = turns.sparkSession.sparkContext.defaultParallelism
        tasks = max(cores, min(_MAX_TASKS, int(long.totals["work"] / limit)))
        in_blocks = _aggregate_conversation_prefixes(
            joined.filter(found.exists).select(*parts.columns), tasks
        )
        conversations = _aggregate_conversations(
            joined.filter(~found.exists)
        ).unionByName(in_blocks)
    else:
        conversations = _aggregate_conversations(parts)

    is_last = col("n_turns") == col("all_turns")
    loss_length = coalesce("reply_length", lit(0))
    return (
        conversations.select("conv_id", "whole", "all_turns", inline("cuts"))
        .filter(col("reply_length").isNotNull() | (is_last & keep_unanswered))
        .select(
            "conv_id",
            "n_turns",
            is_last.alias("is_last"),
            left("whole", col("end").cast("int")).alias("text"),
            (col("end") - len(TURN_END) - loss_length).alias("loss_start"),
            loss_length.alias("loss_length"),
        )
    )


def _aggregate_conversations(turns: DataFrame) -> DataFrame:
    """A row per conversation: its ``whole`` formatted text, the ``cuts`` after its turns, and their number."""
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = _format_turns(turns).withColumns(
        {"n_turns": count("*").over(so_far), "end": F.sum("length").over(so_far)}
    )
    return placed.groupBy("conv_id").agg(
        *_text_and_offset_aggregates(), count("*").alias("all_turns")
    )


def _aggregate_conversation_prefixes(turns: DataFrame, tasks: int) -> DataFrame:
    """As :func:`_whole_conversations`, but a row per block of turns, with its own cuts and all the text to its end."""
    order = [*_turn_order(), "row"]
    rows = turns.withColumn("row", monotonically_increasing_id())
    totals = running_totals(
        _format_turns(rows),
        ["conv_id"],
        order,
        {"turns": lit(1), "chars": col("length")},
    )
    placed = totals.withColumns(
        {
            "n_turns": col("turns_before") + 1,
            "end": col("chars_before") + col("length"),
            # With blocks of this size, copying each to all later ones makes no more rows than there are turns.
            "block": expr("turns_before DIV ceil(sqrt(turns_total))"),
            "last_block": expr("(turns_total - 1) DIV ceil(sqrt(turns_total))"),
        }
    )
    by_block = placed.repartition(tasks, "conv_id", "block").groupBy(
        "conv_id", "block", "last_block", "turns_total"
    )
    copies = by_block.agg(*_text_and_offset_aggregates()).withColumn(
        "target", explode(sequence("block", "last_block"))
    )
    copies = copies.withColumn("cuts", when(col("block") == col("target"), col("cuts")))
    by_target = copies.repartition(tasks, "conv_id", "target").groupBy(
        "conv_id", "target"
    )
    return by_target.agg(
        _concat_ordered("block", "whole").alias("whole"),
        flatten(collect_list("cuts")).alias("cuts"),
        F.max("turns_total").alias("all_turns"),
    ).drop("target")


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _format_turns(turns: DataFrame) -> DataFrame:
    formatted = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
    )
    reply_length = when(col("is_reply"), length("body").cast("bigint"))
    escaped = turns.withColumn("body", escape(col("text")))
    parts = escaped.withColumns(
        {"formatted": formatted, "reply_length": reply_length}
    ).drop("body")
    return parts.withColumn("length", length("formatted"))


def _text_and_offset_aggregates() -> list[Column]:
    cuts = collect_list(struct("n_turns", "end", "reply_length"))
    return [_concat_ordered("n_turns", "formatted").alias("whole"), cuts.alias("cuts")]


def _concat_ordered(order: str, text: str) -> Column:
    return concat_ws("", sort_array(collect_list(struct(order, text)))[text])


def trainable_text() -> Column:
    """The unescaped text under an example's loss mask."""
    return unescape(
        substring(
            "text", (col("loss_start") + 1).cast("int"), col("loss_length").cast("int")
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The original (role, text) of every turn in a formatted text."""

    def parse(turn: Column) -> Column:
        parts = split(left(turn, length(turn) - len(TURN_END)), "\n", 2)
        return bind(
            parts,
            lambda part: struct(
                url_decode(part[0]).alias("role"), unescape(part[1]).alias("text")
            ),
        )

    return transform(array_remove(split(formatted, re.escape(TURN_START)), ""), parse)


def reconstruct_conversations(examples: DataFrame) -> DataFrame:
    """Recover each conversation from the examples of :func:`expand_replies`, to audit what a model will be shown.

    Returns ``conv_id``, the ``turns`` of its last example, the ``loss_text`` of all its examples in order, their
    ``formatted_chars`` and ``n_examples``. ``turns`` is null if no example holds the whole conversation, which
    ``keep_unanswered`` prevents. Contexts are dropped before the shuffle, so a group is at most twice as large as its
    last example. Other columns are dropped, and an empty table stays empty.
    """
    parts = examples.select(
        "conv_id",
        "n_turns",
        trainable_text().alias("reply"),
        when(col("is_last"), col("text")).alias("whole"),
        length("text").alias("length"),
    )
    return parts.groupBy("conv_id").agg(
        parse_turns(F.max("whole")).alias("turns"),
        _concat_ordered("n_turns", "reply").alias("loss_text"),
        F.sum("length").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
