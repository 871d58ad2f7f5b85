"""Remove exact and near-duplicate lines across a corpus. Uses only built-in Spark functions."""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from foldwright.llm.linking import JaccardVerifier, link, drop_singleton_buckets
from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.llm.text import (
    merge_columns,
    bind,
    document_key,
    has_word,
    alias_columns,
)
from foldwright.operators.frames import union_all
from foldwright.workspace import settings

_BYTES_PER_CHARACTER = 4
_SHINGLES_PER_CHUNK = 512
_SHINGLES_PER_UPDATE = 8
_BITMAP_WORDS = 32
# Computing signatures shuffles the text of every distinct line. Multiple passes limit how much is on disk at once.
_NUM_SWEEPS = 2
_HASHING_CONF = {
    # Spark's fast aggregation hash map should fit all the lines in a task.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 20,
    # The multiplications cannot overflow, so skip the ANSI overflow checks.
    "spark.sql.ansi.enabled": "false",
}


class CharacterJaccard(JaccardVerifier):
    """Jaccard verifier over shingles of ``width`` code points. A shorter line is treated as a single shingle."""

    def __init__(self, width: int, threshold: float):
        super().__init__(threshold)
        self.width = width

    def shingles(self, text: Column) -> Column:
        return array_distinct(self._in_order(text))

    def overlap(self, left: Column, right: Column) -> Column:
        def compute_overlap(sets: Column) -> Column:
            union_size = size(sets[0]) - 1
            intersection_size = (
                array_position(sets[0], "") - 1 + size(sets[1]) - union_size
            )
            return struct(
                intersection_size.alias("intersection"), union_size.alias("union")
            )

        # Shingles are never empty, so an empty sentinel marks where the left line's shingles end within the union.
        left_with_sentinel = array_append(self._in_order(left), "")
        sets = bind(
            self.shingles(right),
            lambda rhs: array(array_distinct(concat(left_with_sentinel, rhs)), rhs),
        )
        return bind(sets, compute_overlap)

    def _in_order(self, text: Column) -> Column:
        # Each match consumes one code point. After a zero-width match, the search would resume inside a surrogate pair.
        return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{self.width}}}|\A.+))."), 1)


class BitmapFilteredJaccard(CharacterJaccard):
    """Prunes candidate pairs using :func:`compute_shingle_bitmaps`, with no false negatives (Sandes et al. 2020).

    Each bit set in only one of two bitmaps implies a shingle found in only one of the lines. At similarity t, such
    shingles make up at most ``(1 - t) / (1 + t)`` of the two lines' combined shingle count.
    """

    def __init__(self, width: int, threshold: float, bitmaps: MaterializedTable):
        super().__init__(width, threshold)
        self.bitmaps = bitmaps

    def plausible(self, pairs: DataFrame) -> DataFrame:
        joined, left = self.bitmaps.lookup(pairs, {"node": "left"})
        joined, right = self.bitmaps.lookup(joined, {"node": "right"}, hot_keys=False)
        hamming = sum(
            bit_count(left["bits"][i].bitwiseXOR(right["bits"][i]))
            for i in range(_BITMAP_WORDS)
        )
        numer, denom = self.threshold.as_integer_ratio()
        within_bound = hamming * (denom + numer) <= (
            left["shingles"] + right["shingles"]
        ) * (denom - numer)
        return joined.filter(within_bound).select(*pairs.columns)


def drop_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 12,
    band_rows: int = 4,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first in each group by ``doc_id`` and then line number.

    Lines are split on ``\\n``. Two lines are linked if their MinHash signatures share a band and the exact Jaccard
    similarity of their character shingles meets the threshold; groups are the connected components. A pair with
    similarity s shares a band with a probability of about ``1 - (1 - s ** band_rows) ** bands``: 99.8% at 0.8 with
    the defaults. Exact duplicates are identified by two 64-bit hashes and are always found.

    Returns every row with ``text`` rewritten and ``n_lines_removed`` added. Blank lines are preserved, null text
    stays null, and text with all its lines removed becomes empty. See :func:`document_key` for null and duplicate
    ids. Lines are compared without truncation, empty input returns no rows, and an existing ``n_lines_removed``
    column is overwritten.
    """
    with ScratchSpace() as scratch:
        lines = explode_lines(documents, scratch)
        with ScratchSpace() as lsh_scratch:
            with settings(documents.sparkSession, _HASHING_CONF):
                batches = [
                    lines.filter(pmod("node", lit(_NUM_SWEEPS)) == i)
                    for i in range(_NUM_SWEEPS)
                ]
                signatures = [
                    lsh_scratch.store(
                        compute_band_signatures(batch, shingle_chars, bands, band_rows)
                    )
                    for batch in batches
                ]
            band_postings = union_all(batch.frame for batch in signatures).select(
                "node", explode("bands").alias("bucket")
            )
            shared = scratch.store(drop_singleton_buckets(band_postings, lsh_scratch))

        joined, candidate = scratch.store(
            shared.frame.select("node").distinct()
        ).lookup(lines, {"node": "node"})
        candidate_text = when(candidate.exists, col("text")).alias("text")
        occurrences = scratch.store(
            joined.select("doc", "variant", "line", "node", candidate_text)
        ).frame
        candidates = occurrences.filter("text IS NOT NULL").groupBy("node")
        texts = scratch.store(
            candidates.agg(first("text").alias("text"), count("*").alias("copies"))
        )
        joined, text_lookup = texts.lookup(
            shared.frame, {"node": "node"}, hot_keys=False
        )
        postings = scratch.store(
            joined.select(
                *shared.frame.columns, text_lookup["copies"].alias("priority")
            )
        )

        with settings(documents.sparkSession, _HASHING_CONF):
            bitmaps = scratch.store(compute_shingle_bitmaps(texts.frame, shingle_chars))
        components = link(
            postings,
            texts,
            BitmapFilteredJaccard(shingle_chars, threshold, bitmaps),
            scratch,
        )
        removals = MaterializedTable.of(
            _find_duplicate_lines(components.find(occurrences.drop("text")), scratch)
        )

    joined, removed = removals.lookup(documents, document_key(), hot_keys=False)
    text = when(~removed.exists, col("text")).otherwise(
        _remove_lines(col("text"), removed["lines"])
    )
    num_removed = coalesce(array_size(removed["lines"]), lit(0)).cast("bigint")
    return joined.select(
        *merge_columns(documents, text=text, n_lines_removed=num_removed)
    )


def explode_lines(documents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each line that contains a word, with its position and a ``node`` id shared only by identical lines.

    Node ids are 64-bit hashes, so collisions are expected across billions of distinct lines. A second hash detects
    them, and the affected lines are rehashed until no collisions remain.
    """
    keyed = documents.select(*alias_columns(document_key()), "text")
    lines = keyed.select(
        "doc", "variant", posexplode(split("text", "\n")).alias("line", "text")
    )
    lines = lines.filter(has_word(col("text"))).withColumn("node", _line_hash(0))
    for attempt in itertools.count(1):
        by_node = lines.select("node", xxhash64("text").alias("witness")).groupBy(
            "node"
        )
        collisions = scratch.store(
            by_node.agg(expr("min(witness) < max(witness) AS mixed")).filter("mixed")
        )
        if not collisions.rows:
            return lines
        joined, collision = collisions.lookup(lines, {"node": "node"})
        lines = joined.select(
            *merge_columns(
                lines,
                node=when(collision.exists, _line_hash(attempt)).otherwise(col("node")),
            )
        )


def compute_band_signatures(
    lines: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute the MinHash band keys for each distinct (node, text).

    Each row of each band is the minimum over all the line's shingles under its own permutation. Sharing work
    between rows would cause correlated band misses for lines with few distinct shingles.
    """
    rng = random.Random(0)
    # Updating an aggregate costs more than a comparison, so each update takes the minimum of several shingles.
    hash_cols = [f"hash_{i}" for i in range(_SHINGLES_PER_UPDATE)]
    high_bits = {name: shiftrightunsigned(name, 32) for name in hash_cols}
    hashes = _compute_shingle_hashes(lines, shingle_chars, hash_cols).withColumns(
        high_bits
    )
    # An odd multiplier permutes the 32-bit hashes via the low 32 bits of the product, which is too small to overflow.
    multipliers = [rng.getrandbits(31) | 1 for _ in range(bands * band_rows)]
    permutations = [
        ", ".join(f"shiftleft({name} * {multiplier}L, 32)" for name in hash_cols)
        for multiplier in multipliers
    ]
    minhashes = [expr(f"min(least({permutation}))") for permutation in permutations]
    band_keys = [xxhash64(lit(band), *minhashes[band::bands]) for band in range(bands)]
    return hashes.groupBy("node").agg(array(*band_keys).alias("bands"))


def compute_shingle_bitmaps(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """For each distinct (node, text), count its ``shingles``, including duplicates, and hash them into ``bits``."""
    word_idx = shiftright("hash", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("word")
    by_word = _compute_shingle_hashes(lines, shingle_chars, ["hash"]).groupBy(
        "node", word_idx
    )
    words = by_word.agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"),
        count("*").alias("shingles"),
    )
    bitmap = [
        bit_or(when(col("word") == i, col("bits")).otherwise(0))
        for i in range(_BITMAP_WORDS)
    ]
    return words.groupBy("node").agg(
        F.sum("shingles").alias("shingles"), array(*bitmap).alias("bits")
    )


def _compute_shingle_hashes(
    lines: DataFrame, shingle_chars: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Hash all shingles of each distinct line. The result is partitioned by ``node``.

    Each row holds consecutive shingle hashes in ``hash_cols``. A line's final row is padded with its last shingle.
    """
    stride = _BYTES_PER_CHARACTER
    shingle_bytes = shingle_chars * stride

    def explode_offsets(df: DataFrame, shingles_per_row: int) -> DataFrame:
        with_last = df.withColumn(
            "last", greatest(length("characters") - shingle_bytes + 1, lit(1))
        )
        return with_last.withColumn(
            "start", explode(sequence(lit(1), "last", lit(shingles_per_row * stride)))
        )

    def get_shingle(index: int) -> Column:
        return substring(
            "characters",
            least(col("start") + index * stride, "last"),
            lit(shingle_bytes),
        )

    distinct_lines = lines.groupBy("node").agg(
        encode(first("text"), "UTF-32").alias("characters")
    )
    # Split into chunks first so that a very long line is not copied once per shingle.
    chunk = substring(
        "characters",
        col("start"),
        lit(shingle_bytes + (_SHINGLES_PER_CHUNK - 1) * stride),
    )
    chunks = explode_offsets(distinct_lines, _SHINGLES_PER_CHUNK).select(
        "node", chunk.alias("characters")
    )
    hashes = [xxhash64(get_shingle(i)).alias(name) for i, name in enumerate(hash_cols)]
    return explode_offsets(chunks, len(hash_cols)).select("node", *hashes)


def _line_hash(salt: int) -> Column:
    return xxhash64(lit(salt), "text")


def _find_duplicate_lines(occurrences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return, per document, the line numbers that are not the first occurrence in their component."""
    position = struct("doc", "variant", "line")
    groups = occurrences.groupBy("component").agg(
        F.min(position).alias("first"), count("*").alias("lines")
    )
    joined, group = scratch.store(groups.filter("lines > 1")).lookup(
        occurrences, {"component": "component"}
    )
    return (
        joined.filter(position != group["first"])
        .groupBy("doc", "variant")
        .agg(collect_set("line").alias("lines"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return bind(split(text, "\n"), join_remaining)
