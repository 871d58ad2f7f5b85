"""Tests for the splittable JSON reader. All records are synthetic, and the malformed files are intentional."""

import gzip
import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from foldwright.session import SMALL_TABLE_BYTES
from foldwright.sources import json_documents
from foldwright.sources.json_boundaries import cut_splits, summarise_splits
from foldwright.sources.json_documents import MalformedJsonError, read_json
from foldwright.sources.tables import read_table
from foldwright.workspace import settings
from tests.support import assert_same_rows

SCHEMA = {"id": "bigint", "note": "string", "parts": "array<struct<x:double>>"}
NOTES = [
    ']},{["',
    "\\",
    '\\"',
    "{",
    "}{",
    "",
    None,
    "é漢🙂\n",
    '{"id": 1}, {"id": 2}',
    "{" * 3000,
    "\\\\" * 900,
]


def records(ids):
    return [
        {
            "id": i,
            "note": NOTES[i % len(NOTES)],
            "parts": [{"x": i / 7}, {"x": None}][: i % 3],
        }
        for i in ids
    ]


def to_json_lines(rows):
    return "".join(json.dumps(row, ensure_ascii=False) + "\n" for row in rows)


def read_sorted_rows(spark, directory):
    return read_json(spark, str(directory), SCHEMA).toArrow().sort_by("id").to_pylist()


@pytest.mark.parametrize(
    "options", [{}, {SMALL_TABLE_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}]
)
def test_reads_all_records_across_splits_for_every_layout(spark, tmp_path, options):
    files = {
        "one line.json": json.dumps(
            records(range(200)), separators=(",", ":")
        ).encode(),
        "indented.json": b"\xef\xbb\xbf \n"
        + json.dumps(records(range(200, 230)), indent=2).encode()
        + b"\r\n",
        "lines.json": to_json_lines(records(range(230, 300))).encode(),
        "packed.json.gz": gzip.compress(json.dumps(records(range(300, 320))).encode()),
        "single.json": json.dumps(records([320])[0], indent=1).encode(),
        "empty list.json": b" [ ]\n",
        "blank.json": b"\n",
        "empty.json": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4001,
            "spark.sql.files.openCostInBytes": 1,
            **options,
        },
    ):
        fragments_df = json_documents._read_fragments(
            spark, str(tmp_path / "one line.json")
        )
        assert fragments_df.select(spark_partition_id()).distinct().count() > 20
        assert read_sorted_rows(spark, tmp_path) == records(range(321))


def test_table_round_trips_through_json_lines(spark, odd_source, tmp_path):
    passengers_df = read_table(spark, odd_source, "passengers_train")
    passengers_df.write.json(str(tmp_path / "passengers_train.json"))
    assert_same_rows(
        read_table(spark, str(tmp_path), "passengers_train").toArrow(),
        passengers_df.toArrow(),
    )


def test_empty_array_returns_no_rows(spark, tmp_path):
    (tmp_path / "none.json").write_text("[]")
    assert read_sorted_rows(spark, tmp_path) == []


TRUNCATED_JSON = [
    '[{"id":1},{"id":2}',
    '[{"id":1},{"note":"a}]',
    '{"id":1}\n{',
    '{"id":1}\n{"id"',
    "[",
    '1},{"id":2}]',
    "[1]",
]
MALFORMED_JSON = [
    '[{"id":1}{"id":2}]',
    '[{"id":1},5,{"id":2}]',
    '[{"id":1},]',
    '[{"id":1}][{"id":2}]',
    '[{"id":1}] more',
    '{"id":1},{"id":2}',
    '[{"id":"one"},{"id":2}]',
    '{"id":1 "note":""}',
    '[{"id":1},[{"id":2}]]',
]


@pytest.mark.parametrize("texts", [TRUNCATED_JSON, MALFORMED_JSON])
def test_error_lists_every_malformed_file(spark, tmp_path, texts):
    (tmp_path / "sound.json").write_text(json.dumps(records(range(5))))
    for i, text in enumerate(texts):
        (tmp_path / f"damaged{i}.json").write_text(text)
    with pytest.raises(MalformedJsonError) as exc_info:
        read_json(spark, str(tmp_path), SCHEMA)
    assert [
        text
        for i, text in enumerate(texts)
        if f"damaged{i}.json" not in str(exc_info.value)
    ] == []
    assert "sound.json" not in str(exc_info.value)


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.text('{}[]",\\ a', max_size=6), min_size=1, max_size=8),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_detects_record_boundaries_for_any_split_and_batch_size(
    notes, split_size, batch_size
):
    rows = [{"note": note, "inner": [{note: []}]} for note in notes]
    fragments = [b"{" + text for text in json.dumps(rows).encode().split(b"{")]
    in_string, depth, raw_records = 0, 0, []
    for start in range(0, len(fragments), split_size):
        split_state = dict(
            file=1, start=start, size=0, is_list=True, in_string=in_string, depth=depth
        )
        split = pa.Table.from_pylist(
            [{**split_state, "text": text} for text in fragments[start:][:split_size]]
        )
        for chunk in (
            row
            for batch in cut_splits(split.to_batches(batch_size))
            for row in batch.to_pylist()
        ):
            raw_records.append(
                chunk["text"] if chunk["opens"] else raw_records.pop() + chunk["text"]
            )
        (summary,) = next(summarise_splits(split.to_batches(batch_size))).to_pylist()
        in_string, depth = (
            in_string ^ summary["flips"],
            depth + summary["climbs"][in_string],
        )
    assert [json.loads(text.rstrip(b", ]")) for text in raw_records] == rows and (
        in_string,
        depth,
    ) == (0, -1)
