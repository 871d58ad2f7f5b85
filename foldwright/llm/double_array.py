"""A double-array trie (Aoe 1989) with vectorised matching from many text positions at once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node s transitions on byte c to ``t = base[s] + c`` if ``check[t] == s``. ``value`` is -1 at non-terminal nodes."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, placing each node's children at the first base where all their slots are free."""
        used = bytearray([1] * _ALPHABET_SIZE + [0] * _ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        stack = [(0, 0, sorted(key for key in entries if key))]
        first_free = _ALPHABET_SIZE
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            if not keys:
                continue
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            min_byte = keys[0][depth]
            slot = first_free = used.find(0, first_free)
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.find(0, slot + 1)
            base[node] = slot - min_byte
            used.extend(bytes(max(0, slot + 2 * _ALPHABET_SIZE - len(used))))
            for byte, group in children.items():
                child = base[node] + byte
                used[child], check[child] = 1, node
                stack.append((child, depth + 1, group))
        return cls(
            _to_dense_array(base, len(used), 0),
            _to_dense_array(check, len(used), -1),
            _to_dense_array(value, len(used), -1),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key that begins at one of ``starts`` and ends within its limit."""
        results = [(starts[:0], starts[:0], self.value[:0])]
        positions = starts
        nodes = np.zeros(len(starts), np.int32)
        while len(starts):
            children = self.base[nodes] + data[positions]
            exists = self.check[children] == nodes
            values = self.value[children]
            positions = positions + 1
            matched = np.flatnonzero(exists & (values >= 0))
            results.append((starts[matched], positions[matched], values[matched]))
            active = np.flatnonzero(exists & (positions < limits))
            starts = starts[active]
            positions = positions[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*results)))


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
