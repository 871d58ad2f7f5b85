"""SentencePiece encoding and decoding, using the unigram model's most probable segmentation (Kudo 2018)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    substring,
    when,
)

from foldwright.llm.batches import (
    binary_array,
    buffers,
    list_array,
    sizes_to_offsets,
    with_batched_column,
)
from foldwright.llm.double_array import DoubleArrayTrie
from foldwright.llm.wordwise import CachedWordEncoder, find_word_ends

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
_FALLBACK_ID = -1
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A piece vocabulary. ``spellings`` and ``scores`` are indexed by ID, with a final entry for unknown input."""

    trie: DoubleArrayTrie
    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    has_pieces_across_words: bool

    @classmethod
    def load(cls, model_path: str) -> PieceModel:
        """Load the vocabulary of a SentencePiece model with byte fallback. Its text normalization is not applied.

        BPE models store ranks instead of scores, so their pieces are assigned log probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        piece_bytes, piece_to_id, byte_ids = [], {}, {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_unknown(piece_id):
                piece_bytes.append(UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(piece.replace(SPACE_MARKER, " ").encode())
                piece_to_id[piece_bytes[-1]] = piece_id
        if len(byte_ids) < 256:
            raise ValueError(f"{model_path} has no byte fallback")

        piece_ids = list(piece_to_id.values())
        scores = np.zeros(len(processor) + 1)
        scores[piece_ids] = _log_probabilities(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        scores[_FALLBACK_ID] = scores.min() - _FALLBACK_PENALTY
        return cls(
            DoubleArrayTrie.build(piece_to_id),
            pa.array([*piece_bytes, UNKNOWN_TEXT.encode()], pa.large_binary()),
            scores,
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            len(find_word_ends(np.frombuffer(b"\0".join(piece_to_id), np.uint8))) > 0,
        )

    @cached_property
    def encode(self) -> CachedWordEncoder:
        return CachedWordEncoder(
            self._segment, cut_words=not self.has_pieces_across_words
        )

    def _segment(self, texts: pa.Array) -> pa.ListArray:
        """Build the lattice of matching pieces, find its Viterbi path and apply byte fallback to unknown characters."""
        data, offsets = buffers(texts)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        starts, ends, ids = self.trie.matches(
            data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        )

        has_piece = np.zeros(len(data), bool)
        has_piece[starts[ends == char_ends[starts]]] = True
        unknown_starts = char_starts[~has_piece[char_starts]]
        starts = np.append(starts, unknown_starts)
        ends = np.append(ends, char_ends[unknown_starts])
        ids = np.append(ids, np.full(len(unknown_starts), _FALLBACK_ID, np.int32))

        path = viterbi_path(starts, ends, self.scores[ids], len(data))
        ids_by_byte = np.repeat(ids[path], ends[path] - starts[path])
        emit_mask = ids_by_byte == _FALLBACK_ID
        ids_by_byte[emit_mask] = self.byte_ids[data[emit_mask]]
        emit_mask[starts[path]] = True
        return list_array(ids_by_byte[emit_mask], sizes_to_offsets(emit_mask)[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, offsets = buffers(
            self.spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        return binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )


def encode(
    documents: DataFrame, model: PieceModel, text_col: str = "text", into: str = "ids"
) -> DataFrame:
    """Add the piece IDs of each text, without a shuffle. Null or empty text produces an empty array.

    A space is prepended to the text, and spaces match ``SPACE_MARKER`` in pieces. Out-of-vocabulary characters,
    including the marker itself, fall back to byte pieces, so any text round-trips. Ties between equally probable
    segmentations are broken in favor of the longer last piece.

    Texts are never truncated, but a run without spaces takes one step per character, or a few seconds per
    megabyte. Empty input produces empty output, and an existing column named ``into`` is replaced.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    prefixed_text = when(
        col(text_col) != "", concat(lit(" "), make_valid_utf8(text_col))
    ).otherwise("")
    return with_batched_column(
        documents,
        into,
        "array<int>",
        prefixed_text,
        lambda batch: model_bc.value.encode(batch),
    )


def decode(
    encoded: DataFrame, model: PieceModel, ids_col: str = "ids", into: str = "text"
) -> DataFrame:
    """Add the decoded text for each array of piece IDs. A null or empty array produces an empty string.

    Space markers become spaces and the leading space is removed. Control pieces are skipped, null and unknown IDs
    decode to ``UNKNOWN_TEXT``, and byte pieces that aren't valid UTF-8 decode to U+FFFD.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)
    decoded = with_batched_column(
        encoded,
        into,
        "binary",
        col(ids_col),
        lambda batch: model_bc.value.decode(batch).cast("binary"),
    )
    stripped = substring(
        into, when(substring(into, 1, 1) == lit(b" "), 2).otherwise(1), length(into)
    )
    return decoded.withColumn(into, make_valid_utf8(stripped.cast("string")))


def viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edges of the highest-scoring path from 0 to ``size``, using the Viterbi algorithm.

    The lattice splits into independent blocks at positions that no edge crosses. Each step is vectorized across blocks.
    """
    crossing_counts = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    is_boundary = crossing_counts == 0
    block_starts = np.maximum.accumulate(np.where(is_boundary, np.arange(size + 1), 0))
    steps = starts - block_starts[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    # Within a step, a block's edges all share the same start, so their ends are distinct.
    for step, edges in enumerate(
        np.split(order, np.flatnonzero(np.diff(steps[order])) + 1)
    ):
        path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0.0)
        is_better = path_scores > best_scores[ends[edges]]
        edges = edges[is_better]
        best_scores[ends[edges]], backpointers[ends[edges]] = (
            path_scores[is_better],
            edges,
        )

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def _log_probabilities(scores: Sequence[float]) -> np.ndarray:
    scores = np.array(scores)
    if (scores != np.floor(scores)).any():
        return scores
    frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(frequencies / frequencies.sum())
