"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from foldwright.llm.batches import with_batched_column
from foldwright.llm.components import ConnectedComponents
from foldwright.llm.pivots import FINGERPRINT_BITS, Pivots, find_spanning_edges
from foldwright.llm.stored import ScratchSpace, MaterializedTable
from foldwright.llm.text import merge_columns, text_or_empty

_SHINGLES_PER_BATCH = 50_000


def with_simhash(
    documents: DataFrame,
    shingle_size: int = 3,
    seed: int = 42,
    into: str = "fingerprint",
) -> DataFrame:
    """Add a 64-bit SimHash fingerprint of each full text as a bigint, replacing any column named ``into``.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_size`` words, or all
    words if there are fewer, is joined with spaces and hashed with XXH64, including duplicates. A fingerprint bit is
    set if it is set in more than half of the hashes, so null, empty and blank texts get 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_size, seed) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return with_batched_column(
        documents, into, "bigint", text_or_empty().cast("binary"), fingerprint_batch
    )


def group_by_simhash(
    documents: DataFrame, radius: int = 3, cell_size: int = 256
) -> DataFrame:
    """Cluster near-duplicates, adding ``component_id`` and ``kept``. Needs ``doc_id`` and a bigint ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest ID
    in the row's connected component, and ``kept`` is true for rows with that ID. Fingerprints are deduplicated before
    the search. ``cell_size`` is roughly how many distinct ones are compared together; it never affects the result.

    All rows are returned, and duplicate rows get the same result. A row with a null ID is clustered normally but
    never kept, and a row with a null fingerprint forms its own component. Existing output columns are replaced; all
    other columns are materialized and passed through. Empty input produces empty output.
    """
    documents = MaterializedTable.of(documents).frame
    with ScratchSpace() as scratch:
        grouped = documents.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
        distinct = scratch.store(
            grouped.agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        ).frame
        components = ConnectedComponents(scratch).union(
            find_spanning_edges(distinct, radius, Pivots.draw(), cell_size, scratch)
        )
        assignments = components.find(distinct, "fingerprint")
        clusters = assignments.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("copies").alias("members")
        )
        joined, cluster = scratch.store(clusters.filter("members > 1")).lookup(
            assignments, {"component": "component"}
        )
        canonical_ids = MaterializedTable.of(
            joined.filter(cluster.exists).select(
                "fingerprint", cluster["first"].alias("first")
            )
        )

    joined, cluster = canonical_ids.lookup(documents, {"fingerprint": "fingerprint"})
    component_id = coalesce(cluster["first"], "doc_id").cast("bigint")
    is_canonical = coalesce(col("doc_id") == component_id, lit(False))
    return joined.select(
        *merge_columns(documents, component_id=component_id, kept=is_canonical)
    )


def _compute_fingerprint(text: bytes, shingle_size: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    total = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).tobytes()
