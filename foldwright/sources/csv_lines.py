"""Strict validation and parsing of raw CSV lines stored in a string column.

Spark's CSV reader repairs unescaped quotes and accepts numbers such as ``1e3`` or ``NaN``. This module applies
stricter rules so that malformed lines are rejected rather than partially parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from foldwright.sources.schemas import Schema

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_EMPTY_FIELD_PATTERN = '(?:"")?'
_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]{1,9}(?:\.[0-9]++)?",
}
_TYPES_BY_WIDTH = ["empty", "integer", "float", "text"]


def _matches_field_patterns(text: Column, patterns: Sequence[str]) -> Column:
    return text.rlike(r"\A" + ",".join(patterns) + r"\z")


def is_well_formed(line: Column, num_fields: int) -> Column:
    """Check whether a line has ``num_fields`` fields, each either fully quoted or free of commas and quotes."""
    return _matches_field_patterns(line, [_FIELD_PATTERN] * num_fields)


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. Empty fields become null and whitespace is preserved."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
        unquote,
    )


def is_header(line: Column, schema: Schema) -> Column:
    """Check whether a line lists the schema's column names in order, ignoring case."""
    return is_well_formed(line, len(schema)) & split_fields(lower(line)).eqNullSafe(
        lit(list(schema))
    )


def parse_lines(
    lines_df: DataFrame, line_col: str, schema: Schema, key_col: str
) -> DataFrame:
    """Add a ``status`` and the schema's typed columns, which are null unless the status is 'ok'.

    The other statuses are 'malformed', 'bad_number' and 'no_id' (an empty ``key_col``), in order of precedence.
    """
    line = col(line_col)
    field_patterns = [
        (
            f'(?:{_NUMBER_PATTERNS[dtype]}|"{_NUMBER_PATTERNS[dtype]}"|{_EMPTY_FIELD_PATTERN})'
            if dtype in _NUMBER_PATTERNS
            else _FIELD_PATTERN
        )
        for dtype in schema.values()
    ]
    is_key_missing = line.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{list(schema).index(key_col)}}}{_EMPTY_FIELD_PATTERN}(?:,|\z)"
    )
    status = (
        when(
            _matches_field_patterns(line, field_patterns),
            when(is_key_missing, "no_id").otherwise("ok"),
        )
        .when(is_well_formed(line, len(schema)), "bad_number")
        .otherwise("malformed")
    )
    validated_df = lines_df.withColumn("status", status)
    fields_df = validated_df.withColumn(
        "_fields", when(col("status") == "ok", split_fields(line))
    )
    typed_cols = [
        get("_fields", index).cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(schema.items())
    ]
    return fields_df.select(*validated_df.columns, *typed_cols)


def infer_field_types(
    lines_df: DataFrame, line_col: str, num_fields: int, group_keys: Sequence[str]
) -> DataFrame:
    """Infer the narrowest type for each field of the well-formed lines, per group (e.g. per file)."""
    fields_df = lines_df.filter(is_well_formed(col(line_col), num_fields)).select(
        *group_keys, posexplode(split_fields(col(line_col))).alias("place", "field")
    )
    field = col("field")
    integer_pattern = _NUMBER_PATTERNS["bigint"]
    type_width = (
        when(field.isNull(), 0)
        .when(_matches_field_patterns(field, [integer_pattern]), 1)
        .when(_matches_field_patterns(field, [integer_pattern + r"\.[0-9]++"]), 2)
        .otherwise(3)
    )
    return fields_df.groupBy(*group_keys, (col("place") + 1).alias("field_no")).agg(
        get(lit(_TYPES_BY_WIDTH), F.max(type_width)).alias("inferred_type"),
        count(field).alias("filled"),
        count_if(field.isNull()).alias("missing"),
    )
