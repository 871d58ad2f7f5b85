"""Report jobs that each apply one operator to a full table in a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from foldwright.llm import unigram
from foldwright.llm.line_dedup import drop_repeated_lines
from foldwright.llm.near_duplicates import near_duplicate_groups
from foldwright.llm.packing import tokenize_and_split, pack
from foldwright.llm.quality import LikelihoodRatioModel, score_quality
from foldwright.llm.repeats import remove_repeated_substrings
from foldwright.llm.simhash import group_by_simhash, with_simhash
from foldwright.llm.text import text_or_empty
from foldwright.llm.warc import index_archives, read_pages, write_archives
from foldwright.operators.frames import repartition_small_scan
from foldwright.workspace import ScratchFolder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the id and text of all documents."""
    return repartition_small_scan(
        spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"),
        "doc_id",
    )


def read_trusted_ids(spark: SparkSession, source: str) -> DataFrame:
    """Read the ids of documents labelled as high quality and not labelled as toxic."""
    return (
        spark.read.parquet(f"{source}/labels.parquet")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality signals, score it against the trusted set and flag whether to keep it."""
    documents = read_texts(spark, source)
    return score_quality(
        documents, LikelihoodRatioModel.fit(documents, read_trusted_ids(spark, source))
    ).drop("text")


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(read_texts(spark, source))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.8 on four-word shingles, and flag each group's first."""
    return near_duplicate_groups(read_texts(spark, source), shingle_words=4).drop(
        "text"
    )


def simhash_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance 3, and flag each group's first."""
    groups = group_by_simhash(
        with_simhash(read_texts(spark, source), into="text").toDF(
            "doc_id", "fingerprint"
        )
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of at least 100 bytes, and hash the remainder."""
    num_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_substrings(read_texts(spark, source)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, and report each chunk's position and token id checksum."""
    chunks = tokenize_and_split(
        read_texts(spark, source), get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizers)
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def sentencepiece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that decoding restores the original text."""
    model = unigram.PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizers))
    texts = read_texts(spark, source).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    encoded = unigram.encode(texts, model, into="text").withColumnRenamed("text", "ids")
    return unigram.decode(encoded, model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        (sha2("text", 256) == col("text_sha256")).alias("restored"),
        "ids",
    )


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and report on each page."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    archives = write_archives(pages, folder or ScratchFolder(spark, "archives").path)
    return read_pages(index_archives(archives)).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
