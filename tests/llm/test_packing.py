"""Test sequence packing against reference tokenization of the full texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from foldwright.llm.jobs import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from foldwright.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    shortest_pack_first,
)
from foldwright.llm.token_ids import with_token_ids
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_edge_case_rows,
)

SEPARATORS = [
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    " ",
    " ",
    "　",
    "'s",
    "é",
]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_patterns_include_each_chunk_exactly_once(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 64
        packed_counts.update(
            {
                length: occurrences * count
                for length, occurrences in Counter(pattern).items()
            }
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 12)))
def test_patterns_match_sequential_packing(histogram):
    packs = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and (
            candidates := [pack for pack in packs if sum(pack) + length <= 32]
        ):
            min(candidates, key=lambda pack: (sum(pack), pack)).append(length)
            remaining -= 1
        while remaining:
            packs.append([length] * min(remaining, 32 // length))
            remaining -= len(packs[-1])
    actual = [
        pattern
        for pattern, count in shortest_pack_first(histogram, 32)
        for _ in range(count)
    ]
    assert sorted(actual) == sorted(map(tuple, packs))


def test_assigns_chunk_to_shortest_pack():
    assert sorted(shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)) == [
        ((6, 3), 1),
        ((7,), 1),
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    separator_texts = [
        f"{a}x{a}{b} y {a}{b}z{b}\n" for a in SEPARATORS for b in SEPARATORS
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    vocab_text = "\n".join(
        tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        )
    )
    unicode_text = " ".join(f"{char}a{char}1{char}!" for char in map(chr, range(0x600)))
    special_token_text = "a <|endoftext|> b<|endoftext|>"
    rows = with_edge_case_rows(
        [
            *separator_texts,
            special_token_text,
            vocab_text,
            unicode_text,
            generate_text("long", 30_000),
        ]
    )
    docs_df = documents(spark, rows).withColumn("original", col("text"))
    for row in collect_and_check_passthrough(
        with_token_ids(docs_df, get_tokenizer_path(name), end_id=7), rows
    ):
        expected = tokenizer.encode(row.original or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 7]


def test_sequences_are_contiguous_and_include_each_token_exactly_once(spark):
    rows = with_edge_case_rows(generate_text(i, 1 + i % 70) for i in range(400))
    path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), path, capacity=128).withColumn(
            "lane", lit("mine")
        ),
        128,
    )
    chunks = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        )
    assert (
        Counter((row.doc_id, row.start, row.doc_tokens, row.ids) for row in chunks)
        == expected
    )

    sequences = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert (row.offset, 4 * row.length, row.lane) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
            "mine",
        )
        sequences[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 128
    )
    assert sum(map(len, sequences.values())) > 0.97 * 128 * len(sequences)
    padded = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, 128, pad_id=-1).collect()
    }
    assert padded == {
        sequence_id: ids + [-1] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.range(10).toDF("length"), capacity=8)


def test_preserves_map_column(spark):
    packed_rows = pack(
        spark.range(3).selectExpr("id + 500 AS length", "map('id', id) AS details")
    ).collect()
    assert sorted((row.length, row.details) for row in packed_rows) == [
        (500 + n, {"id": n}) for n in range(3)
    ]
