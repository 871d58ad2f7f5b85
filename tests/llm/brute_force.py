"""Brute-force reference implementations of the conversation trie, hard negative mining and SimHash grouping."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

import xxhash

TRIE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
TRIPLE_COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def turns_by_conversation(rows: Iterable[Sequence]) -> dict[int, tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (-math.inf if turn is None else turn, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[1:] for turn in sorted(turns))
        for conv_id, turns in conversations.items()
    }


def build_trie_rows(conversations: Mapping[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(
                [turns[: depth + 1]] if depth < len(turns) else []
            )
    rows = []
    for node, ids in members.items():
        subtree = [node]
        for prefix in subtree:
            subtree += children[prefix]
        n_leaves = sum(not children[prefix] for prefix in subtree)
        saved_tokens = sum(
            (len(members[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        ends_sha256 = hashlib.sha256(
            ",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()
        ).hexdigest()
        parent_id = members[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                n_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
    return sorted(rows)


def mine_triples(
    rows: Iterable[Sequence], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor in (point for point in points if is_anchor(point[0])):
        others = [point for point in points if point is not anchor]
        scored = [
            (sum(a * b for a, b in zip(anchor[1], vector)), vec_id, label)
            for vec_id, vector, label in others
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        for pos_score, pos_id, _ in [hit for hit in scored if hit[2] == anchor[2]][:5]:
            negatives = [
                hit
                for hit in scored
                if hit[2] != anchor[2]
                and 50 * pos_score <= 100 * hit[0] <= 95 * pos_score
            ]
            triples += [
                (anchor[0], pos_id, rank, hit[1], pos_score, hit[0])
                for rank, hit in enumerate(negatives[:3], 1)
            ]
    return sorted(triples)


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: Mapping[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component.

    Two ids are linked if the Hamming distance between their fingerprints is at most ``radius``.
    """
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            for other, fingerprint in fingerprints.items():
                if (
                    other not in components
                    and ((fingerprint ^ fingerprints[node]) % 2**64).bit_count()
                    <= radius
                ):
                    components[other] = root
                    queue.append(other)
    return components
