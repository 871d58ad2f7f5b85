"""Per-task steps of the suffix sort: selecting suffixes, sorting a bucket and finding its duplicate spans.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its minimizer, where the hash
of the following bytes is smallest, so equal windows have their anchors at the same offset. Only suffixes that start
at an anchor are sorted. Each represents the few dozen overlapping windows around that anchor and stores their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i8"), ("end", "<i8")]
)
_PREFIX_BYTES = 16
_CHUNK_BYTES = 1 << 16
_POSITION_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixOps:
    """Operations on arrays of anchored suffixes, for windows of ``length`` bytes.

    A suffix covers the windows that start from ``near`` to ``far`` bytes before its anchor. Its ``text`` has the
    anchor at index ``reach`` and is zero-filled outside those windows.
    """

    def __init__(self, length: int):
        if not 1 <= length <= 4096:
            raise ValueError("the minimum repeat length must be from 1 to 4096 bytes")
        self.length = length
        self.lead = min(_PREFIX_BYTES, length)
        self.reach = length - self.lead
        self.width = self.reach + length
        location_fields = [("doc", "<i8"), ("variant", "<i8"), ("anchor", "<i4")]
        self.dtype = np.dtype(
            [
                *location_fields,
                ("near", "<i2"),
                ("far", "<i2"),
                ("text", "u1", (self.width,)),
            ]
        )

    def of(
        self, data: np.ndarray, offsets: np.ndarray, **locations: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield suffixes covering all windows of the texts. ``locations`` holds each text's doc, variant and start."""
        for chunk_start in range(0, len(data), _CHUNK_BYTES):
            num_windows = min(_CHUNK_BYTES, len(data) - chunk_start)
            chunk = np.pad(
                data[chunk_start : chunk_start + num_windows + self.length],
                (self.reach, self.width + 8),
            )
            anchors = self._anchors(chunk[self.reach :], num_windows)
            first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
            last_idx, anchors = (
                np.append(first_idx[1:], num_windows) - 1,
                anchors[first_idx],
            )

            text_idx = np.searchsorted(offsets[:-1], chunk_start + anchors, "right") - 1
            first_idx = np.maximum(first_idx, offsets[text_idx] - chunk_start)
            last_idx = np.minimum(
                last_idx, offsets[text_idx + 1] - self.length - chunk_start
            )
            anchors, text_idx, first_idx, last_idx = (
                values[first_idx <= last_idx]
                for values in (anchors, text_idx, first_idx, last_idx)
            )

            suffixes = np.empty(len(anchors), self.dtype)
            suffixes["doc"], suffixes["variant"] = (
                locations["doc"][text_idx],
                locations["variant"][text_idx],
            )
            suffixes["anchor"] = (
                chunk_start + anchors - offsets[text_idx] + locations["start"][text_idx]
            )
            suffixes["text"] = sliding_window_view(chunk, self.width)[anchors]
            yield self.narrow(suffixes, anchors - last_idx, anchors - first_idx)

    def _anchors(self, chunk: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the leftmost position with the smallest hash in each of the first ``num_windows`` windows."""
        words = np.ndarray(
            num_windows + self.reach, "<u8", chunk, strides=(1,)
        ) << np.uint64(8 * max(0, 8 - self.lead))
        hashes = (words ^ (words >> 29)) * _HASH_MULTIPLIER
        keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(words), dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return (keys & ((1 << _POSITION_BITS) - 1)).astype(np.int64)

    def narrow(
        self, suffixes: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Restrict the suffixes, in place, to the given windows."""
        suffixes["near"], suffixes["far"] = near, far
        columns = np.arange(self.width, dtype=np.int16)
        starts = self.reach - suffixes["far"][:, None]
        ends = self.width - suffixes["near"][:, None]
        suffixes["text"] *= (starts <= columns) & (columns < ends)
        return suffixes

    def leads(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's prefix: the bytes starting at the anchor that all of its windows share."""
        return suffixes["text"][:, self.reach : self.reach + self.lead]

    def window_keys(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a global sort key for one window of each suffix, ordered by prefix, offset, bytes and location."""
        windows = sliding_window_view(suffixes["text"], self.length, axis=1)
        location = [
            _to_sortable_bytes(suffixes[name]) for name in ("doc", "variant", "anchor")
        ]
        selected = windows[np.arange(len(suffixes)), self.reach - offsets]
        return as_byte_strings(
            np.hstack(
                [
                    self.leads(suffixes),
                    _to_sortable_bytes(offsets)[:, -2:],
                    selected,
                    *location,
                ]
            )
        )

    def pool(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate runs of identical suffixes, returning the earliest of each and the spans of the duplicates."""
        order = np.lexsort(
            (
                suffixes["anchor"],
                suffixes["variant"],
                suffixes["doc"],
                hash_rows(suffixes["text"]),
            )
        )
        suffixes = suffixes.take(order)
        is_duplicate = _equals_previous_row(
            suffixes["near"], suffixes["far"], as_byte_strings(suffixes["text"])
        )
        is_later = is_duplicate & ~_equals_previous_row(
            suffixes["doc"], suffixes["variant"], suffixes["anchor"]
        )
        duplicates = suffixes.compress(is_later)
        return suffixes.compress(~is_duplicate), self._spans(
            duplicates, duplicates["near"], duplicates["far"]
        )

    def repeats(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the spans of windows that duplicate an earlier window among these suffixes.

        Two windows at the same offset are equal if their suffixes have a long enough common prefix (LCP) both forward
        and backward. Sorting in either direction makes such suffixes adjacent.
        """
        suffixes = suffixes.take(multikey_quicksort(suffixes["text"][:, self.reach :]))
        forward_lcp = compute_lcp_array(suffixes["text"][:, self.reach :])
        suffixes = suffixes.compress(
            np.maximum(forward_lcp[:-1], forward_lcp[1:])
            >= self.length - suffixes["far"]
        )
        forward_lcp = compute_lcp_array(suffixes["text"][:, self.reach :])
        reversed_text = suffixes["text"][:, self.length - 1 :: -1]
        order = multikey_quicksort(reversed_text)
        backward_lcp = compute_lcp_array(reversed_text[order])
        backward_rank = np.argsort(order)

        min_offsets = np.maximum(
            suffixes["near"],
            self.length - np.maximum(forward_lcp[:-1], forward_lcp[1:]),
        )
        max_offsets = np.minimum(
            suffixes["far"],
            np.maximum(backward_lcp[:-1], backward_lcp[1:])[backward_rank] - self.lead,
        )
        locations = as_byte_strings(
            np.hstack(
                [
                    _to_sortable_bytes(suffixes[name])
                    for name in ("doc", "variant", "anchor")
                ]
            )
        )
        location_ranks = np.unique(locations, return_inverse=True)[1]
        near = np.full(len(suffixes), self.length)
        far = np.full(len(suffixes), -1)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            forward_group = np.cumsum(forward_lcp < self.length - offset)[candidates]
            backward_group = np.cumsum(backward_lcp < self.lead + offset)[
                backward_rank[candidates]
            ]
            group_ids = np.unique(
                forward_group * (len(suffixes) + 1) + backward_group,
                return_inverse=True,
            )[1]
            min_ranks = np.full(len(candidates), len(suffixes))
            np.minimum.at(min_ranks, group_ids, location_ranks[candidates])
            duplicates = candidates[location_ranks[candidates] > min_ranks[group_ids]]
            near[duplicates], far[duplicates] = (
                np.minimum(near[duplicates], offset),
                offset,
            )
        return self._spans(suffixes.compress(far >= 0), near[far >= 0], far[far >= 0])

    def _spans(
        self, suffixes: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Merge the given windows into disjoint byte spans. The windows of a single suffix always overlap."""
        anchors = suffixes["anchor"].astype(np.int64)
        columns = [
            suffixes["doc"],
            suffixes["variant"],
            anchors - far,
            anchors - near + self.length,
        ]
        spans = np.rec.fromarrays(columns, dtype=SPAN_DTYPE).take(
            np.lexsort(columns[2::-1])
        )
        doc_offsets = (
            np.cumsum(~_equals_previous_row(spans["doc"], spans["variant"])) << 32
        )
        running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
        is_first = spans["start"] + doc_offsets > np.append(0, running_max_end)[:-1]
        merged = spans.compress(is_first)
        merged["end"] = (running_max_end - doc_offsets)[np.roll(is_first, -1)]
        return merged


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick 1997), using 8-byte keys.

    Each unsorted partition is split three ways around a pivot, and rows equal to the pivot advance to their next key.
    Each pass is vectorized across all partitions.
    """
    keys = _words(strings, ">u8").astype(np.uint64)
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    positions = np.arange(len(keys))
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        rows = order[positions]
        values = keys.ravel()[rows * keys.shape[1] + np.repeat(depths, sizes)]
        pivots = np.repeat(values[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row, with a 0 at both ends."""
    mismatches = np.ones((len(strings) + 1, strings.shape[1] + 1), bool)
    mismatches[1:-1, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def as_byte_strings(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def hash_rows(strings: np.ndarray) -> np.ndarray:
    words = _words(strings, "<u8")
    return (words ^ (words >> 32)) @ np.cumprod(
        np.full(words.shape[1], _HASH_MULTIPLIER)
    ) >> 8


def _words(strings: np.ndarray, dtype: str) -> np.ndarray:
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(dtype)


def _to_sortable_bytes(values: np.ndarray) -> np.ndarray:
    """Encode each signed integer as eight bytes whose lexicographic order matches numeric order."""
    return (
        (values.astype(np.int64) ^ np.int64(-(2**63)))
        .astype(">i8")
        .view(np.uint8)
        .reshape(-1, 8)
    )


def _equals_previous_row(*columns: np.ndarray) -> np.ndarray:
    is_equal = np.zeros(len(columns[0]), bool)
    is_equal[1:] = np.logical_and.reduce(
        [column[1:] == column[:-1] for column in columns]
    )
    return is_equal
