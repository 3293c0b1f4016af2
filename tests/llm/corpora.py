"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " Two\twords\r\n",
    "naïve café 東京 🙂 x",
    "\0 \0",
    "a" * 5000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc_no",
    "doc_version",
    "part",
    "node",
    "kept",
    "count",
    "size",
    "lines",
    "words",
    "blob",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 11 == 10 or i == num_words - 1)
        for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of document ids and texts, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(docs), "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def build_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def least_connected(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def similarity_groups(sets: Sequence[set], threshold_percent: int = 80) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return least_connected(len(sets), edges)


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
