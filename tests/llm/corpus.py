"""Synthetic texts for the tests, and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwright.operators.frames import create_local_table
from tests.support import get_physical_plan

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "node",
    "component",
    "digest",
    "size",
    "count",
    "lines",
    "spans",
    "term",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "two  WORDS",
    "été  ñ 漢字 🙂  x\x0by\r\nz\x00",
    "a" * 3000,
]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "tur",
    "é",
    "zen",
    "Pa",
    "qui",
    "ß",
    "dor",
    "ne",
    "vu",
    "ish",
    "ob",
    "wy",
    "gra",
]


def generate_text(seed: Hashable, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: Hashable, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids from 0, then append edge-case texts, a duplicate row, a duplicate id and rows with null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate = (9000, generate_text("repeated", 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (9000, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    df = create_local_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(
    result_df: DataFrame, input_rows: Sequence[tuple]
) -> list:
    """Collect the result, asserting that row count and passthrough columns are intact and no internal columns leak."""
    output_rows = result_df.collect()
    assert len(output_rows) == len(input_rows)
    assert all(
        row[name] == "mine" for row in output_rows for name in CONFLICTING_COLUMNS
    )
    assert not [name for name in result_df.columns if name.startswith("_")]
    return output_rows


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


def brute_force_groups(sets: Mapping[Hashable, set]) -> dict[Hashable, frozenset]:
    """Map each key to its connected component, linking sets whose Jaccard similarity is at least 0.8."""
    groups = {key: frozenset([key]) for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap)
            and groups[a] != groups[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups
