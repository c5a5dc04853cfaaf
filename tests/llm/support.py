"""Helpers for building synthetic test corpora and comparing results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.batches import arrow_schema

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ed", "sh", "ly", "wh", "an", "ble"],
    "bb": ["eau", "é", "ou", "ment", "ç", "aux", "oi", "è", "que", "ier"],
    "cc": ["ко", "ст", "на", "ль", "ва", "ни", "ро", "же", "ть", "ми"],
}
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "😀",
    "a\x00b",
    "é" * 70_000,
    "word " * 120_000,
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema string."""
    schema = arrow_schema(schema_ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema_ddl).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        tokens[pos : pos + n_removed] = words(rng, n_added)
    return " ".join(tokens)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
