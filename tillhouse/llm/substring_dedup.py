"""Word-level substring deduplication using seed-and-extend matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.repeats import SHARD_EXCERPTS, remove_repeated_spans
from tillhouse.llm.texts import PRESERVE_CASE, Texts, Words
from tillhouse.llm.winnowing import winnow


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, shard_excerpts: int = SHARD_EXCERPTS
) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including overlapping ones and those within a single document, so no tie-breaking is
    needed. Duplicate rows count as separate occurrences. Null or empty text has no words.

    Candidates are grouped by winnowed anchor, then extended word by word in both directions.

    Args:
        shard_excerpts: approximate number of occurrences of one anchor compared per shard.
            Does not affect the result.

    Returns:
        One row per document: `doc_id`, `n_words`, `n_removed`, the maximal `removed` spans (word
        offsets, end exclusive) and the `kept` words, joined by spaces.
    """
    matcher = _SeedAndExtend(window=min_words, gram=(min_words + 2) // 3)
    result = remove_repeated_spans(docs, matcher, shard_excerpts).withColumnRenamed(
        "n_units", "n_words"
    )
    return result.withColumn("kept", col("kept").cast("string"))


@dataclass(frozen=True)
class _SeedAndExtend:
    """Extends all occurrences of a seed at once to avoid pairwise comparisons.

    Occurrences that match so far share an equivalence class, and each additional word refines the
    classes. Two occurrences share a window if they remain in the same class after extending some
    words to the left and the rest of the window length to the right.
    """

    window: int
    gram: int

    def units(self, texts: Texts) -> Words:
        return Words.of(texts, PRESERVE_CASE)

    def classify(self, excerpts: Words) -> tuple[np.ndarray, np.ndarray]:
        seeds = winnow(excerpts, self.gram, self.window)
        _, word_ids = excerpts.distinct()

        def extend_seeds(offsets: range) -> list[np.ndarray]:
            step_classes = [np.zeros_like(seeds.position)]
            for offset in offsets:
                step_classes.append(
                    _refine_classes(
                        step_classes[-1],
                        word_ids.take(seeds.position + offset, mode="clip"),
                    )
                )
            return step_classes

        # The right extension also compares the seed, so hash collisions cannot cause false matches.
        right_classes = extend_seeds(range(self.window))
        left_classes = extend_seeds(range(-1, self.gram - self.window - 1, -1))

        starts, class_ids = [], []
        for n_left, left_ids in enumerate(left_classes):
            start = seeds.position - n_left
            in_bounds = (start >= seeds.start) & (start + self.window <= seeds.end)
            window_classes = _refine_classes(
                left_ids[in_bounds], right_classes[self.window - n_left][in_bounds]
            )
            starts.append(start[in_bounds])
            class_ids.append(window_classes + n_left * len(start))
        return np.concatenate(starts), np.concatenate(class_ids)


def _refine_classes(class_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a new class id to each distinct (class id, value) pair."""
    return pd.factorize(class_ids << 32 | values)[0]
