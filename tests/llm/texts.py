"""Helpers for building small test corpora. All text is generated from synthetic syllables."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df

SYLLABLES = {
    "north": ["ka", "tu", "rik", "mök", "sal", "ven", "jor", "ut"],
    "south": ["bi", "ado", "ez", "ña", "que", "llo", "ci", "go"],
    "east": ["да", "ру", "мик", "ло", "шен", "ат", "во", "ки"],
}

# Column names the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    "key",
    "own_key",
    "other_key",
    "found",
    "node",
    "place",
    "row",
    "draw",
    "bucket",
    "prediction",
    "tagging",
    "a.b",
)


def words(rng: Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, or from plain texts using their index as doc_id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, pairs, "doc_id bigint, text string")


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long texts, null and duplicate IDs, and an exact duplicate."""
    rng = Random(99)
    duplicate_row = (904, random_text(rng, 90))
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, random_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (904, random_text(rng, 90)),
        (None, random_text(rng, 90)),
        (-(2**63), "\U0001f600 İß\0 中文"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def brute_force_components(nodes, has_edge) -> list[int]:
    """Return the lowest index in each node's connected component, by comparing all pairs."""
    labels = list(range(len(nodes)))
    for i, node in enumerate(nodes):
        merged_labels = {labels[j] for j in range(i) if has_edge(nodes[j], node)} | {i}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    return labels
