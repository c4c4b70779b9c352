"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0ÇODE 😀\x00 \ufeffb",
    "a b c d",
    "A B C D",
    "x" * 5000,
]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "id",
    "node",
    "shard",
    "word",
    "words",
    "label",
    "score",
    "count",
    "block",
    "epoch",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()
_FUNCTION_WORDS = "the the the the of of and and to a in is that it for".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words mixed with English function words at a realistic frequency."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = (
        [generate_word() for _ in range(min(10, num_words - start))]
        for start in range(0, num_words, 10)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with placeholders."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text_bytes = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text_bytes.lower() if lower else text_bytes).decode()
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def find_min_reachable_ids(
    ids: Sequence[int | None], adjacency: Mapping[int, set[int]]
) -> list[int | None]:
    """Return the smallest non-null ID reachable from each node, where nodes are indices into ``ids``."""
    min_ids = []
    for start_node in range(len(ids)):
        visited, frontier = set(), {start_node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        min_ids.append(
            min((ids[node] for node in visited if ids[node] is not None), default=None)
        )
    return min_ids
