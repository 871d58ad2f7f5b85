"""JSON files containing either a top-level array of records or concatenated records, as in JSON Lines.

Spark's built-in reader parses an array in a single task. Here, either layout is split by byte range like plain text.
A task cannot tell whether its split starts inside a string or a record, so the first pass summarises each split's
state changes for either case, and running sums over the summaries give each split's initial parser state. The second
pass segments the text at record boundaries for Spark to parse. Only the few records that cross a split or batch
boundary are shuffled.
"""

from __future__ import annotations

import math
import threading

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from foldwright.operators.joins import LookupTable
from foldwright.sources.json_boundaries import (
    SPLIT_KEYS,
    SEGMENT_SCHEMA,
    SUMMARY_SCHEMA,
    cut_splits,
    summarise_splits,
)
from foldwright.sources.schemas import Schema, to_ddl
from foldwright.workspace import checkpoint, settings, ship_package, stage_as_parquet

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_CONFIG_LOCK = threading.Lock()
# File extensions of the formats that Spark decompresses on read.
_COMPRESSED_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
_BOM_BYTES = 3
_MAX_REPORTED_FILES = 10


class MalformedJsonError(ValueError):
    """Raised when a file is truncated, does not contain JSON records, or has a value that does not match the schema."""


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all records from a file or directory, detecting each file's layout from its content.

    Records are parsed eagerly and staged as Parquet in the shared directory, so malformed files are reported here
    by name and later passes avoid reparsing the text. Missing fields are null; an empty array or file yields no
    rows. Only a single record has to fit in a task's memory.
    """
    ship_package(spark)
    # Both passes must see the same splits, even if the cluster scales up in between.
    pinned_conf = {
        _MIN_PARTITIONS_KEY: spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    }
    with _SPLIT_CONFIG_LOCK, settings(spark, pinned_conf):
        fragments_df = _read_fragments(spark, path)
        splits_df = checkpoint(
            _with_initial_states(
                fragments_df.drop("path").mapInArrow(summarise_splits, SUMMARY_SCHEMA)
            )
        )
        _raise_if_malformed(
            _find_incomplete_files(splits_df),
            fragments_df,
            "cut off, or not a list or sequence of records",
        )
        segments_df = _join_states_and_sort(fragments_df, splits_df).mapInArrow(
            cut_splits, SEGMENT_SCHEMA
        )
        partial_text = when(~col("whole"), col("text").cast("string")).alias("piece")
        staged_df = stage_as_parquet(
            _parse_segments(segments_df, expr("IF(whole, text, NULL)"), schema)
            .select("*", partial_text)
            .drop("text")
        )
    reassembled_df = stage_as_parquet(
        _reassemble_records(staged_df.filter("NOT whole"), schema)
    )
    records_df = (
        staged_df.filter("whole").select(*reassembled_df.columns).union(reassembled_df)
    )
    _raise_if_malformed(
        records_df.filter("faulty"),
        fragments_df,
        "a record is malformed or does not fit the schema",
    )
    return records_df.select("record.*")


def write_documents(
    df: DataFrame,
    path: str,
    key_col: str,
    records_per_document: int = 50,
    mode: str = "error",
) -> None:
    """Write a DataFrame as JSON documents of roughly equal size, hash-partitioned by a unique key.

    Each document is written by a single task, so larger inputs produce more documents rather than larger ones.
    """
    num_documents = max(1, math.ceil(df.count() / records_per_document))
    num_partitions = min(
        num_documents,
        max(df.sparkSession.sparkContext.defaultParallelism, num_documents // 100),
    )
    document_id = (
        pmod(xxhash64(key_col), lit(num_documents)).cast("int").alias("document")
    )
    records_df = df.select(document_id, struct("*").alias("record")).repartitionById(
        num_partitions, "document"
    )
    documents_df = (
        records_df.groupBy("document")
        .agg(to_json(collect_list("record")))
        .drop("document")
    )
    documents_df.write.option("maxRecordsPerFile", 1).mode(mode).text(path)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read fragments from each opening brace to the next. Text before a file's first brace also gets a leading brace."""
    is_compressed = substring_index("_metadata.file_name", ".", -1).isin(
        *_COMPRESSED_EXTENSIONS
    )
    return spark.read.text(path, lineSep="{").select(
        col("_metadata.file_path").alias("path"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        when(is_compressed, -1).otherwise(col("_metadata.file_size")).alias("size"),
        concat(lit("{"), "value").cast("binary").alias("text"),
    )


def _with_initial_states(summaries_df: DataFrame) -> DataFrame:
    """Add each split's initial parser state (``in_string`` and nesting ``depth``) and its file's layout."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        summaries_df.withColumn(
            "in_string", coalesce(F.sum("flips").over(preceding_window), lit(0)) % 2
        )
        .withColumn("climb", expr("climbs[int(in_string)]"))
        .withColumn("depth", coalesce(F.sum("climb").over(preceding_window), lit(0)))
        .withColumn("is_list", F.max("opening").over(file_window).startswith("["))
    )


def _find_incomplete_files(splits_df: DataFrame) -> DataFrame:
    """Find files with an invalid prefix, an unterminated string, record or array, or bytes not in any fragment."""
    is_balanced = "CASE WHEN max(opening) = '[{' THEN -1 WHEN max(opening) IN ('{', '[]', '') THEN 0 END <=> sum(climb)"
    is_fully_read = f"max(size) = -1 OR max(size) - sum(bytes) IN (0, {_BOM_BYTES})"
    is_valid = expr(
        f"sum(flips) % 2 = 0 AND ({is_balanced}) AND ({is_fully_read})"
    ).alias("sound")
    return splits_df.groupBy("file").agg(is_valid).filter("NOT sound")


def _join_states_and_sort(fragments_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    state_lookup = LookupTable.of_stored(
        splits_df.select(*SPLIT_KEYS, "is_list", "in_string", "depth")
    )
    fragments_df = fragments_df.select(*SPLIT_KEYS, "text")
    if state_lookup.small:
        return fragments_df.join(
            broadcast(state_lookup.table), list(SPLIT_KEYS), "left"
        )
    repartitioned_df = fragments_df.withColumn(
        "place", monotonically_increasing_id()
    ).repartition(*SPLIT_KEYS)
    return repartitioned_df.join(
        state_lookup.table, list(SPLIT_KEYS), "left"
    ).sortWithinPartitions(*SPLIT_KEYS, "place")


def _parse_segments(segments_df: DataFrame, text: Column, schema: Schema) -> DataFrame:
    """Parse ``text`` into a ``record`` column, setting ``faulty`` if the record or its trailing separator is invalid.

    The parser ignores trailing content after a value. To detect it, the text is wrapped in an array with an empty
    record appended, and the parsed array must have exactly two elements.
    """
    wrapped_json = concat(
        lit('{"pair":['), text.cast("string"), expr("IF(is_list, '{}]}', ',{}]}')")
    )
    options = {"columnNameOfCorruptRecord": "fault", "allowSingleQuotes": "false"}
    wrapper_schema = f"pair array<struct<{to_ddl(schema)}>>, fault string"
    parsed_df = segments_df.withColumn(
        "json", from_json(wrapped_json, wrapper_schema, options)
    )
    is_malformed = "json.fault IS NOT NULL OR NOT array_size(json.pair) <=> 2 AS faulty"
    return parsed_df.selectExpr(
        *segments_df.columns, "get(json.pair, 0) AS record", is_malformed
    )


def _reassemble_records(partial_df: DataFrame, schema: Schema) -> DataFrame:
    """Reassemble and parse records that cross a split or batch boundary, plus each file's last record.

    Record IDs are assigned without the segment text, which keeps it out of the per-file window.
    """
    segment_keys = [*SPLIT_KEYS, "number"]
    file_window = Window.partitionBy("file")
    record_ids_df = partial_df.select(
        *segment_keys,
        count_if("opens").over(file_window.orderBy("start", "number")).alias("stretch"),
    )
    record_ids_df = record_ids_df.withColumn(
        "is_last", col("stretch") == F.max("stretch").over(file_window)
    )
    text = array_join(
        sort_array(collect_list(struct("start", "number", "piece")))["piece"], ""
    ).alias("text")
    segments_df = (
        partial_df.join(record_ids_df, segment_keys)
        .groupBy("file", "stretch", "is_list", "is_last")
        .agg(text)
    )
    normalized_text = when(
        expr("is_list AND is_last"), regexp_replace("text", r"\]\s*\z", ",")
    ).otherwise(col("text"))
    return _parse_segments(segments_df, normalized_text, schema).select(
        "file", "record", "faulty"
    )


def _raise_if_malformed(
    malformed_df: DataFrame, fragments_df: DataFrame, reason: str
) -> None:
    if file_ids := [
        row.file
        for row in malformed_df.select("file").distinct().take(_MAX_REPORTED_FILES)
    ]:
        path_rows = (
            fragments_df.filter(col("file").isin(file_ids))
            .select("path")
            .distinct()
            .collect()
        )
        raise MalformedJsonError(
            f"{reason}: {', '.join(sorted(row.path for row in path_rows))}"
        )
