"""Test the WARC on-disk format, indexing, coalesced range reads and write/read round trips."""

import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from foldwright.llm.warc import (
    index_archives,
    plan_reads,
    read_pages,
    read_records,
    write_archives,
)
from foldwright.operators.frames import create_local_table
from tests.llm.corpus import generate_text

pytestmark = pytest.mark.usefixtures("few_tasks")

SCHEMA = "page_id bigint, url string, html string"
SHARED_PAYLOAD = "é" * 50
# Synthetic pages. The third has a payload that resembles a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "https://a.example/5", SHARED_PAYLOAD),
    (2, None, SHARED_PAYLOAD),
    (
        3,
        "https://a.example/ x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n",
    ),
    (None, "https://a.example/none", SHARED_PAYLOAD),
    (6, "https://a.example/6", "s" * 99),
    (7, "https://a.example/7", "s" * 99),
    (8, "https://a.example/8", None),
    (9, "https://a.example/9", generate_text("long", 50_000)),
    (9, "https://a.example/9", generate_text("long", 50_000)),
]


def test_write_read_round_trip(spark, tmp_path):
    pages_df = (
        create_local_table(spark, PAGES, SCHEMA)
        .coalesce(2)
        .withColumns({"payload": lit(1), "digest": lit(2)})
    )
    index_df = index_archives(
        write_archives(pages_df, str(tmp_path / "my archives"), archive_bytes=500)
    )
    actual = read_pages(index_df).collect()
    revisits = {5: 2, None: 2}
    expected = [
        (page_id, (html or "").encode(), revisits.get(page_id))
        for page_id, _, html in PAGES
    ]
    assert Counter(
        (row.page_id, row.payload, row.refers_to) for row in actual
    ) == Counter(expected)
    for row in actual:
        assert row.record_type == ("revisit" if row.page_id in revisits else "response")
        assert row.payload_digest == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"
    assert {row.page_id: row.url for row in actual}[
        3
    ] == "https://a.example/%20x%0D%0AWARC-Type:%20revisit"
    assert [
        row.payload.decode() for row in read_pages(index_df, "page_id = 5").collect()
    ] == [SHARED_PAYLOAD]

    headers_by_page = {}
    for entry in index_df.collect():
        record = gzip.decompress(
            Path(entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        headers_by_page[entry.page_id] = dict(
            re.findall(r"\n(.+?): ([^\r]*)", header.decode())
        )
        assert header.startswith(b"WARC/1.1\r\n") and len(block) - 4 == int(
            headers_by_page[entry.page_id]["Content-Length"]
        )
        assert (SHARED_PAYLOAD.encode() in block) == (entry.page_id == 2)
    assert (
        headers_by_page[5]["WARC-Refers-To"]
        == headers_by_page[2]["WARC-Record-ID"]
        != headers_by_page[5]["WARC-Record-ID"]
    )


def test_large_scale_plan_deduplicates_skewed_payloads(spark, tmp_path, as_if_huge):
    pages = [
        (
            page_id,
            "https://a.example/",
            SHARED_PAYLOAD if page_id % 3 else generate_text(page_id, 30),
        )
        for page_id in range(90)
    ]
    index_df = index_archives(
        write_archives(
            create_local_table(spark, pages, SCHEMA).coalesce(3), str(tmp_path)
        )
    )
    actual = sorted(
        (row.page_id, row.payload.decode(), row.refers_to)
        for row in read_pages(index_df).collect()
    )
    assert actual == [
        (page_id, html, 1 if html == SHARED_PAYLOAD and page_id > 1 else None)
        for page_id, _, html in pages
    ]


def test_write_is_idempotent(spark, tmp_path):
    pages_df = create_local_table(spark, PAGES, SCHEMA).coalesce(2)
    first_paths, second_paths = (
        {row.file for row in write_archives(pages_df, str(tmp_path)).collect()}
        for _ in range(2)
    )
    assert first_paths == second_paths == set(map(str, tmp_path.iterdir()))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_pages(
            index_archives(
                write_archives(create_local_table(spark, [], SCHEMA), str(tmp_path))
            )
        ).count()
        == 0
    )


def test_coalesces_reads_for_nearby_records(spark):
    record_locations = [
        ("a", 20, 10),
        ("a", 0, 10),
        ("a", 41, 5),
        ("a", 95, 10),
        ("a", 105, 5),
        ("b", 10, 10),
    ]
    ranges = plan_reads(
        create_local_table(
            spark, record_locations, "file string, offset bigint, length bigint"
        ),
        10,
        100,
    ).collect()
    expected = [
        ("a", 0, 30, 2),
        ("a", 41, 46, 1),
        ("a", 95, 105, 1),
        ("a", 105, 110, 1),
        ("b", 10, 20, 1),
    ]
    assert (
        sorted((row.file, row.start, row.end, len(row.records)) for row in ranges)
        == expected
    )


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    # Write a synthetic record to a complete archive and a deliberately truncated one.
    gzip_member = gzip.compress(
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "whole").write_bytes(gzip_member * 2)
    (tmp_path / "cut").write_bytes(gzip_member[:-3])
    complete_df, truncated_df = (
        create_local_table(spark, [(str(tmp_path / name),)], "file string")
        for name in ("whole", "cut")
    )
    assert [
        (row.record_type, row.payload)
        for row in read_records(index_archives(complete_df)).collect()
    ] == [("resource", b"hi")] * 2
    with pytest.raises(Exception, match="ends inside the record"):
        index_archives(truncated_df)
