"""Tokenize each distinct word once, for tokenizers whose tokens never span a word and its trailing whitespace."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.llm.batches import binary_array, buffers, iter_slices

_MAX_CACHE_BYTES = 32 << 20
_CHUNK_BYTES = 128 << 10
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character."""
    offsets = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    return offsets[
        (data[offsets - 1] < 0x80) | ~np.isin(data[offsets - 2], _UNICODE_SPACE_BYTES)
    ]


class CachedWordEncoder:
    """Encodes texts word by word, keeping leading spaces and storing token ids in a size-limited cache."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], cut_words: bool):
        self._encode, self._cut_words = encode, cut_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cut_words:
            is_boundary[find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode(uncached[chunk])
                    for chunk in iter_slices(uncached, _CHUNK_BYTES)
                ),
            ]
        )
        if self._words.nbytes + uncached.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(indices)
