"""Detect record boundaries within JSON file splits.

Each task receives the ``text`` of consecutive fragments, each from one opening brace to the next, with the ``file``
and ``start`` of their split. A fragment starts a record if its brace is neither in a string nor in another record.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwright.arrow import group_consecutive_batches

SPLIT_KEYS = ("file", "start")
SUMMARY_SCHEMA = "file bigint, start bigint, size bigint, bytes bigint, opening string, flips bigint, climbs array<bigint>"
SEGMENT_SCHEMA = "file bigint, start bigint, is_list boolean, number bigint, opens boolean, whole boolean, text binary"

_QUOTE = 2
# Byte lookup table: 1 for an opening bracket, -1 for a closing bracket, _QUOTE for a double quote, otherwise 0.
_BYTE_CLASSES = bytes(
    {"{": 1, "[": 1, "}": 255, "]": 255, '"': _QUOTE}.get(chr(byte), 0)
    for byte in range(256)
)
_WHITE_SPACE = b" \t\r\n"


class _StateDeltas(NamedTuple):
    """Cumulative parser state changes at each fragment boundary, including both ends.

    ``flips`` is the quote parity: 1 after an odd number of unescaped quotes. ``climbs`` is the change in nesting
    depth: the first row applies if the fragments start outside a string, and the second if they start inside one.
    """

    flips: np.ndarray
    climbs: np.ndarray

    @classmethod
    def of(cls, fragments: pa.Array) -> _StateDeltas:
        data, offsets = _concat_fragments(fragments)
        masked_bytes = data.to_pybytes().replace(b"\\\\", b"__").replace(b'\\"', b"__")
        byte_classes = np.frombuffer(masked_bytes.translate(_BYTE_CLASSES), np.int8)
        token_positions = np.flatnonzero(byte_classes != 0)
        byte_classes = np.append(0, byte_classes[token_positions])
        token_counts = np.searchsorted(token_positions, offsets)
        quote_parity = np.cumsum(byte_classes == _QUOTE) % 2
        depth_deltas = np.where(byte_classes == _QUOTE, 0, byte_classes)
        return cls(
            quote_parity[token_counts],
            np.cumsum(
                [depth_deltas * (1 - quote_parity), depth_deltas * quote_parity], axis=1
            )[:, token_counts],
        )


def summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's quote parity and depth changes and, for a file's first split, the prefix up to any brace."""
    for (file, start, size), split_batches in group_consecutive_batches(
        batches, [*SPLIT_KEYS, "size"]
    ):
        prefix = None
        bytes_read = 0
        quote_parity = 0
        depth_deltas = np.zeros(2, np.int64)
        for batch_index, batch in enumerate(split_batches):
            fragments = batch["text"]
            bytes_read += _concat_fragments(fragments)[0].size
            if start == 0 and batch_index == 0:
                prefix = (
                    fragments[0]
                    .as_py()[1:]
                    .translate(None, _WHITE_SPACE)[:8]
                    .decode(errors="replace")
                )
                fragments = fragments[1:]
                bytes_read = bytes_read - 1
            if len(fragments):
                deltas = _StateDeltas.of(fragments)
                depth_deltas += deltas.climbs[[quote_parity, 1 - quote_parity], -1]
                quote_parity ^= int(deltas.flips[-1])
                prefix = None if prefix is None else prefix.removesuffix("{") + "{"
        row = dict(
            file=file,
            start=start,
            size=size,
            bytes=bytes_read,
            opening=prefix or "",
            flips=quote_parity,
            climbs=depth_deltas,
        )
        yield pa.RecordBatch.from_pylist([row])


def cut_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge fragments into segments from one record's start to the next, given each split's initial parser state.

    A segment at a batch boundary is not marked ``whole``: it may be missing its end or, unless ``opens`` is true,
    its beginning.
    """
    for (_, start, in_string, depth), split_batches in group_consecutive_batches(
        batches, [*SPLIT_KEYS, "in_string", "depth"]
    ):
        if depth is None:
            raise RuntimeError("a JSON file changed while it was being read")
        fragments_read = 0
        for batch_index, batch in enumerate(split_batches):
            if not len(
                batch := batch[1:] if start == 0 and batch_index == 0 else batch
            ):
                continue
            deltas, (data, offsets) = _StateDeltas.of(batch["text"]), _concat_fragments(
                batch["text"]
            )
            in_string_flags = in_string ^ deltas.flips
            depths = depth + deltas.climbs[in_string]
            is_record_start = ((in_string_flags == 0) & (depths == 0))[:-1]
            segment_starts = np.union1d([0], np.flatnonzero(is_record_start))
            segment_offsets = pa.py_buffer(
                np.append(offsets[segment_starts], offsets[-1])
            )
            segments = {
                "number": fragments_read + segment_starts,
                "opens": is_record_start[segment_starts],
                "whole": is_record_start[segment_starts]
                & (segment_starts != segment_starts[-1]),
                "text": pa.Array.from_buffers(
                    batch["text"].type,
                    len(segment_starts),
                    [None, segment_offsets, data],
                ),
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(segment_starts)
                    for name in (*SPLIT_KEYS, "is_list")
                }
                | segments
            )
            in_string = in_string_flags[-1]
            depth = depths[-1]
            fragments_read = fragments_read + len(batch)


def _concat_fragments(fragments: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the fragments as one contiguous buffer, along with their boundary offsets."""
    _, offsets, data = fragments.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(fragments.type) else np.int32
    offsets = np.frombuffer(
        offsets, offset_dtype, fragments.offset + len(fragments) + 1
    )[fragments.offset :]
    return data.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]
