"""Write pages as WARC 1.1 archives, index archives, and read selected records by byte range.

Each record is a separate gzip member. Tasks access the files through PyArrow, so the directory can be on any
shared file system that PyArrow supports.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from foldwright.llm.stored import MaterializedTable
from foldwright.llm.text import text_or_empty
from foldwright.workspace import qualify_path, ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_HEADER_END = b"\r\n\r\n"
_SCAN_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return the ``file`` and ``size`` of each archive.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the smallest id (nulls last) become response records and the rest become revisit records.
    A null url or id omits its header field, and whitespace and control characters in a url are percent-encoded.
    Pages are never split across records, other columns are ignored, and empty input produces no files.

    Files are renamed into place only once complete, and their names include a content digest, so task retries are
    safe. Only the returned files are part of the output.
    """
    ship_package(pages.sparkSession)
    output_dir = qualify_path(pages.sparkSession, output_dir).removeprefix("file:")
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = MaterializedTable.of(
        by_digest.agg(
            F.min("page_id").alias("page_id"), count("*").alias("rows")
        ).filter("rows > 1")
    )
    joined, original = originals.lookup(rows, {"digest": "digest"})
    refers_to = when(
        ~original["page_id"].eqNullSafe(col("page_id")), original["page_id"]
    )
    records = joined.select(_serialize_record(refers_to, captured_at).alias("record"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, file_index = bytearray(), 0
        for batch in batches:
            for record in batch["record"]:
                archive += gzip.compress(record.as_py(), compresslevel=3, mtime=0)
                if len(archive) >= archive_bytes:
                    yield _write_archive_file(archive, output_dir, file_index)
                    archive, file_index = bytearray(), file_index + 1
        if archive:
            yield _write_archive_file(archive, output_dir, file_index)

    archives = MaterializedTable.of(
        records.mapInArrow(write_partition, "file string, size bigint")
    )
    originals.folder.discard()
    return archives.frame


def index_archives(archives: DataFrame) -> DataFrame:
    """Scan each archive in the ``file`` column once and materialize an index with one row per record.

    Each row has the record's file, offset and length, plus its url, payload_digest, record_type, page_id and
    refers_to, which are null if missing from the header. A corrupt or truncated archive raises an error.
    """
    ship_package(archives.sparkSession)

    def scan_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for offset, length, record in _iter_gzip_members(file):
                yield file, offset, length, record.partition(_HEADER_END)[0]

    files = archives.select("file").filter("file IS NOT NULL")
    files = files.repartition(max(1, files.count()), "file").distinct()
    headers = files.mapInArrow(
        lambda batches: _to_record_batches(
            scan_headers(batches), "file", "offset", "length", "head"
        ),
        "file string, offset bigint, length bigint, head binary",
    )
    return MaterializedTable.of(
        headers.select("file", "offset", "length", *_parse_header_columns())
    ).frame


def plan_reads(
    index_rows: DataFrame, max_gap_bytes: int = 64 << 10, range_bytes: int = 4 << 20
) -> DataFrame:
    """Coalesce index rows into byte ranges: file, start, end and the (offset, length) of the ``records``.

    Records at most ``max_gap_bytes`` apart are merged into one range, but the start offsets within a range never
    differ by more than ``range_bytes``.
    """
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    spans = index_rows.selectExpr(
        "file", "offset", "length", f"offset DIV {range_bytes} AS section"
    ).dropna()
    window = Window.partitionBy("file", "section").orderBy("offset")
    end = col("offset") + col("length")
    with_gaps = spans.repartition(num_partitions, "file", "section").withColumn(
        "gap", col("offset") - lag(end).over(window)
    )
    with_range_ids = with_gaps.withColumn(
        "range", count(when(col("gap") > max_gap_bytes, 1)).over(window)
    )
    ranges = with_range_ids.groupBy("file", "section", "range").agg(
        F.min("offset").alias("start"),
        F.max(end).alias("end"),
        sort_array(collect_list(struct("offset", "length"))).alias("records"),
    )
    return ranges.select("file", "start", "end", "records").sortWithinPartitions(
        "file", "start"
    )


def read_records(
    index_rows: DataFrame, max_gap_bytes: int = 64 << 10, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the indexed header fields and ``payload`` of each index row's record, without resolving revisits."""
    ship_package(index_rows.sparkSession)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                file, start, end, spans = (
                    column[i].as_py() for column in batch.columns
                )
                file_system, path = _resolve_filesystem(file)
                with file_system.open_input_file(path) as archive:
                    content = archive.read_at(end - start, start)
                for span in spans:
                    rel_offset = span["offset"] - start
                    yield _split_header_and_payload(
                        gzip.decompress(
                            content[rel_offset : rel_offset + span["length"]]
                        )
                    )

    records = plan_reads(index_rows, max_gap_bytes, range_bytes).mapInArrow(
        lambda batches: _to_record_batches(read_ranges(batches), "head", "payload"),
        "head binary, payload binary",
    )
    return records.select(*_parse_header_columns(), "payload")


def read_pages(index: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Read the response and revisit records whose index rows match ``condition``, each with its full payload.

    A payload shared by several revisits is read once. It is null if the index has no response with that digest.
    """
    responses = index.filter("record_type = 'response'")
    revisits = index.filter("record_type = 'revisit'").filter(condition)
    digests = revisits.select("payload_digest").distinct()
    referenced_responses = responses.dropDuplicates(["payload_digest"]).join(
        digests, "payload_digest", "left_semi"
    )
    payloads = MaterializedTable.of(
        read_records(referenced_responses).select("payload_digest", "payload")
    )
    revisit_headers = read_records(revisits).drop("payload")
    joined, original = payloads.lookup(
        revisit_headers, {"payload_digest": "payload_digest"}
    )
    return read_records(responses.filter(condition)).union(
        joined.select(*revisit_headers.columns, original["payload"])
    )


def _serialize_record(refers_to: Column, captured_at: datetime) -> Column:
    """Serialize a row as a response record, or as a revisit record if ``refers_to`` is not null."""

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast(
            "binary"
        )

    is_revisit = refers_to.isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    block = concat(
        build_header("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, b"").otherwise(col("payload")),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_url(col("url").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(refers_to)),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": refers_to,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return concat(build_header("WARC/1.1", warc_fields), block, lit(_HEADER_END))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its response's id."""
    md5_hex = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        return when(char <= " ", concat(lit("%"), F.hex(char))).otherwise(char)

    return when(
        url.rlike(r"[\x00-\x20]"), concat_ws("", transform(split(url, ""), escape_char))
    ).otherwise(url)


def _parse_header_columns() -> list[Column]:
    def extract_field(name: str) -> Column:
        return nullif(
            regexp_extract(col("head").cast("string"), rf"(?i)\n{name}: *([^\r]*)", 1),
            lit(""),
        )

    return [
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").try_cast("bigint").alias("page_id"),
        extract_field("Refers-To-Page-ID").try_cast("bigint").alias("refers_to"),
    ]


def _split_header_and_payload(record: bytes) -> tuple[bytes, bytes]:
    header, _, block = record.removesuffix(_HEADER_END).partition(_HEADER_END)
    is_http = b"\ncontent-type: application/http" in header.lower()
    return header, block.partition(_HEADER_END)[2] if is_http else block


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(location)


def _write_archive_file(
    archive: bytearray, output_dir: str, file_index: int
) -> pa.RecordBatch:
    digest = hashlib.sha256(archive).hexdigest()[:32]
    file_name = (
        f"part-{TaskContext.get().partitionId():05}-{file_index:03}-{digest}.warc.gz"
    )
    file_system, path = _resolve_filesystem(output_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(archive)
    file_system.move(temp_path, f"{path}/{file_name}")
    return pa.record_batch(
        {"file": [f"{output_dir}/{file_name}"], "size": [len(archive)]}
    )


def _iter_gzip_members(file: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    file_system, path = _resolve_filesystem(file)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_SCAN_BYTES):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            chunks, length = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (buffer := stream.read(_SCAN_BYTES)):
                    raise ValueError(f"{file} ends inside the record at byte {offset}")
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer)
            buffer = decompressor.unused_data
            yield offset, length - len(buffer), b"".join(chunks)
            offset += length - len(buffer)


def _to_record_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(
                dict(zip(column_names, map(list, zip(*buffered_rows))))
            )
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(dict(zip(column_names, map(list, zip(*buffered_rows)))))
