"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.runtime import create_local_dataframe

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\x00inside and no-break spaces \x1f here",
    "Ünïcödé ΣΊΣΥΦΟΣ 漢字かな 🙂🙂 é",
    "12345 !!! ???",
]

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "variant",
    "start",
    "length",
    "node",
    "kept",
    "score",
    "spans",
    "component_id",
)


def create_corpus_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def with_edge_case_rows(texts: Iterable[str]) -> Rows:
    """Assign IDs to the texts and add edge-case texts, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, rows[2][1])]


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
