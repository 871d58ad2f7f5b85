"""Test that each pipeline stage removes only the synthetic cases it targets."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from foldwright.workspace import get_shared_folder
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

pytestmark = pytest.mark.usefixtures("few_tasks")


def write_labels(output_dir, doc_ids):
    labels = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "quality": [1] * len(doc_ids),
        "toxic": [0] * len(doc_ids),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = [generate_text(i, 120) for i in range(60)]
    unique_text = generate_text("fresh", 100)
    # Synthetic cases: low-quality text, an exact duplicate, a duplicate line, a rewrapped duplicate and a quoted passage.
    # The last two are too short after deduplication: a duplicate with one unique line, and a quote with a three-word prefix.
    injected_docs = {
        100: generate_text("junk", 600).replace(" ", "$$$ "),
        101: clean_texts[1],
        102: f"{generate_text('own line', 50)}\n{clean_texts[2]}",
        103: "\n".join(
            " ".join(clean_texts[3].split()[start : start + 10])
            for start in range(0, 120, 10)
        ),
        104: f"{unique_text}:{clean_texts[4][:300]}",
        105: None,
        106: f"{clean_texts[6]}\n{generate_text('edited line', 15)}",
        107: f"a few words:{clean_texts[7][:300]}",
    }
    rows = [
        *enumerate(clean_texts),
        *injected_docs.items(),
        (5, clean_texts[5]),
        (None, generate_text("no id", 120)),
    ]
    write_labels(tmp_path, list(range(40)))
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "kept": lit("mine")}
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        actual = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert all(
            row.n_chars == len(row.text)
            and {row[c] for c in [*CONFLICTING_COLUMNS, "kept"]} == {"mine"}
            for row in actual
        )
        remaining_ids.append({row.doc_id for row in actual} - {*range(60), None})
    assert remaining_ids == [
        {101, 102, 103, 104, 106, 107},
        {102, 103, 104, 107},
        {102, 104, 107},
        {102, 104},
    ]
    expected = {
        **dict(enumerate(clean_texts)),
        102: generate_text("own line", 50),
        104: f"{unique_text}:",
        None: generate_text("no id", 120),
    }
    assert {row.doc_id: row.text for row in actual} == expected and len(actual) == len(
        expected
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    } == set(expected)


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_data(
    spark, tmp_path
):
    write_labels(tmp_path, [1])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(shared_dir.glob("corpus-*"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).count() == 0
        and set(shared_dir.glob("corpus-*")) == paths_before
    )
