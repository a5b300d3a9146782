"""Small synthetic corpora used in tests."""

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_ITEM_SCHEMA = "item_id BIGINT, text STRING"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra so vi an el".split(),
    "bb": "sch ung ei ber keit zu ö ra an st".split(),
    "cc": "eau é oi que ment ç ou ne el tion".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "at batch block bucket content copies digest doc hash host id item leak n_tokens offset pass "
    "paths record row salt score scores shard size slot ticket tokens words"
).split()


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def perturb_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None], **fields) -> DataFrame:
    records = [
        {"doc_id": doc_id, "text": text} | fields for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENT_SCHEMA, records)


EDGE_CASE_ROWS = [
    (1, prose(1, 60), "aa", "web", 1),
    (1, prose(1, 60), "aa", "web", 1),
    (1, prose(2, 60, "bb"), "bb", "web", 1),
    (2, None, "aa", "web", None),
    (3, "", "aa", "books", 0),
    (4, " \t\n", None, None, 3),
    (5, "12 + 34 = 46", "bb", "books", 12),
    (6, prose(3, 80_000, "bb"), "bb", None, 1),
    (7, "x" * 20_000, None, "web", 1),
    (-8, "Grüße  \U0001f600 \x00 世界\r\n", None, "Ünï", 1),
    (None, prose(1, 60), "aa", "books", 1),
    (None, None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"a.b": F.lit(1), "tags": F.create_map(F.lit(1), F.lit(2))}
    )


def make_edge_case_docs(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def extra_columns_preserved(df: DataFrame, *replaced_columns: str) -> bool:
    """Return whether the extra columns are unchanged and each appears exactly once."""
    collected = df.select(
        *(name for name in CONFLICTING_COLUMNS if name not in replaced_columns), "`a.b`"
    ).collect()
    has_unique_names = len(set(df.columns)) == len(df.columns)
    return (
        has_unique_names
        and "tags" in df.columns
        and {v for row in collected for v in row} == {"mine", 1}
    )


def reference_components(adjacency: np.ndarray) -> list[tuple[int, int, int]]:
    """Return each node's index, its degree and the lowest index in its connected component."""
    adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(adjacency))
    while (
        (
            min_neighbour_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return list(
        zip(range(len(adjacency)), adjacency.sum(axis=1).tolist(), labels.tolist())
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
