"""Encode text as packed binary token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from foldwright.llm.batches import binary_array, with_batched_column
from foldwright.llm.text import text_or_empty
from foldwright.llm.wordwise import CachedWordEncoder

ID_DTYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.int32())
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short words in Latin, Greek or Cyrillic script, whose character classes are the same in all recent Unicode versions.
_PLAIN_WORD_PATTERN = r"^[\n\x20-\x7E\x{A1}-\x{4FF}]{1,100}$"


def with_token_ids(
    documents: DataFrame, tokenizer_path: str, end_id: int = 0
) -> DataFrame:
    """Replace ``text`` with ``ids``: its token IDs followed by ``end_id``, packed as little-endian uint32.

    No other special tokens are added, and null text is treated as empty. Only the driver needs the tokenizer file.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(ID_DTYPE), offsets[1:], end_id
        )
        return binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * ID_DTYPE.itemsize
        ).cast(pa.binary())

    texts_df = documents.withColumn("ids", make_valid_utf8(text_or_empty())).drop(
        "text"
    )
    return with_batched_column(texts_df, "ids", "binary", col("ids"), encode_batch)


class _Encoder:
    """Tokenizer wrapper that is lazily initialized once per Python worker."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._cut_words = _splits_at_word_ends(config)
        self._ranks = _get_merge_ranks(config["model"]) if self._cut_words else None
        self._added = [token["content"] for token in config["added_tokens"]]

    @cached_property
    def encode(self) -> CachedWordEncoder:
        return CachedWordEncoder(
            self._by_ranks_where_plain if self._ranks else self._by_tokenizer,
            self._cut_words,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _by_tokenizer(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string()).to_pylist()
        return pa.array(
            [
                self._tokenizer.encode(word, add_special_tokens=False).ids
                for word in strings
            ],
            _ID_LIST_TYPE,
        )

    def _by_ranks_where_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode with tiktoken (4x as fast) where both libraries pre-tokenize identically, else with ``tokenizers``."""
        strings = words.cast(pa.large_string())
        is_plain = np.asarray(pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN))
        for token in self._added:
            is_plain = is_plain & ~np.asarray(pc.match_substring(strings, token))
        plain_ids = pa.array(
            map(self._merger.encode_ordinary, strings.filter(is_plain).to_pylist()),
            _ID_LIST_TYPE,
        )
        all_ids = pa.concat_arrays(
            [plain_ids, self._by_tokenizer(words.filter(~is_plain))]
        )
        return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))


def _get_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless the model is a standard byte-level BPE with IDs in merge order."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        return None
    # Visible Latin-1 characters map to their own byte; the other bytes are assigned code points from U+0100.
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _splits_at_word_ends(config: dict) -> bool:
    """Return True for standard byte-level tokenizers, which can encode word by word. Others receive the full text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    crosses_words = any(
        token["rstrip"] or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    return bool(is_byte_level) and config["normalizer"] is None and not crosses_words
