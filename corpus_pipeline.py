"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source directory. All but the last preserve their
input columns. The first stage drops rows with null text, though every stage accepts them. Null ids and duplicate
rows are handled as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from foldwright.llm.jobs import (
    BYTE_LEVEL_TOKENIZER,
    read_trusted_ids,
    get_tokenizer_path,
)
from foldwright.llm.line_dedup import drop_repeated_lines
from foldwright.llm.near_duplicates import drop_near_duplicates
from foldwright.llm.packing import tokenize_and_split, pack
from foldwright.llm.quality import MIN_WORDS, LikelihoodRatioModel, score_quality
from foldwright.llm.repeats import remove_repeated_substrings
from foldwright.llm.stored import swept
from foldwright.llm.text import WORD_PATTERN, alias_columns
from foldwright.operators.frames import repartition_small_scan
from foldwright.workspace import ScratchFolder

MIN_RETAINED_FRACTION = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted documents."""
    model = LikelihoodRatioModel.fit(docs, read_trusted_ids(spark, sf_dir))
    return (
        score_quality(_alias_passthrough_columns(docs), model)
        .filter("kept")
        .select(*alias_columns(_get_original_columns(docs)))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, dropping documents that this reduces to fewer than ten words.

    Documents that lose at least 80% of their text are also dropped: they are near-duplicates, and the remaining
    text would no longer be detected as such.
    """
    deduped_df = drop_repeated_lines(
        _alias_passthrough_columns(docs).withColumn("size_before", octet_length("text"))
    )
    return _apply_text_edits(
        docs,
        deduped_df,
        col("text"),
        col("n_lines_removed") > 0,
        col("size_before") * MIN_RETAINED_FRACTION,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes, dropping documents reduced to fewer than ten words."""
    return _apply_text_edits(
        docs,
        remove_repeated_substrings(_alias_passthrough_columns(docs)),
        col("kept_text"),
        size("removed_spans") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 1,024 tokens."""
    return pack(tokenize_and_split(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the corpus, writing each result to the shared folder and reading it back."""
    docs = repartition_small_scan(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"
    )
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with swept():
            docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *[_get_column_alias(index, name) for index, name in enumerate(docs.columns)]
    )


def _get_original_columns(docs: DataFrame) -> dict[str, Column]:
    return {
        name: col(_get_column_alias(index, name))
        for index, name in enumerate(docs.columns)
    }


def _get_column_alias(index: int, name: str) -> str:
    return name if name in ("doc_id", "text") else f"column{index}"


def _apply_text_edits(
    docs: DataFrame,
    edits_df: DataFrame,
    text: Column,
    was_edited: Column,
    size_threshold: Column | int = 0,
) -> DataFrame:
    """Apply the edited text, restore the original column names and update ``n_chars`` for edited rows.

    An edited row is kept only if it has at least ``MIN_WORDS`` words and more than ``size_threshold`` bytes.
    """
    columns = _get_original_columns(docs)
    # Emit the text from a generator so that filter pushdown does not evaluate it twice.
    edit_columns = inline(
        array(
            struct(
                *alias_columns(
                    {
                        "text": text,
                        "was_cut": was_edited,
                        "scrap_size": lit(size_threshold),
                    }
                )
            )
        )
    )
    edited_df = edits_df.select(
        *[column for name, column in columns.items() if name != "text"], edit_columns
    )
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("was_cut"), length).otherwise(columns["n_chars"])
    is_long_enough = (octet_length("text") > col("scrap_size")) & col("text").rlike(
        rf"\A(?:\s*+{WORD_PATTERN}+){{{MIN_WORDS}}}"
    )
    return edited_df.filter(~col("was_cut") | is_long_enough).select(
        *alias_columns(columns)
    )
