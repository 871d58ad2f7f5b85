"""Column expressions for document tables, which have an integer ``doc_id``, a ``text`` and any other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    transform,
    xxhash64,
)

from foldwright.functions.sql_text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    # Fast path: most texts start with a word, so the comparison short-circuits the regex.
    return (text >= "!") | text.rlike(r"\S")


def document_key() -> dict[str, Column]:
    """Return the composite key that identifies and orders documents.

    Documents are ordered by ``doc_id`` (nulls last), then by a hash of the text. Rows with the same key are treated
    as one document, so repeated rows get the same result and are never flagged as duplicates of each other.
    """
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)),
        "variant": xxhash64(text_or_empty()),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` of the values from a single literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``func``. Inside an array function, Spark would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def merge_columns(source: DataFrame, /, **new_columns: Column) -> list[Column]:
    """Return the columns of ``source`` plus ``new_columns``, replacing existing columns with the same name."""
    names = {name.lower(): name for name in [*source.columns, *new_columns]}
    return alias_columns(
        {name: new_columns.get(name, col(quoted(name))) for name in names.values()}
    )
