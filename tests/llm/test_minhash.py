"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, random_words
from tests.support import assert_same_rows
from tillhouse.llm.minhash import (
    EstimatedJaccard,
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    sketch,
)
from tillhouse.llm.texts import Texts


def brute_force_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[pos : pos + 5] for pos in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return [
        (key, len(shingles[key]), label, key == label) for key, label in labels.items()
    ]


def make_near_duplicate_rows():
    rng = random.Random(9)
    base, sliding_source, template, threshold_doc = (
        random_words(rng, count) for count in (100, 400, 60, 44)
    )
    texts = [random_words(rng, 50) for _ in range(5)]
    for _ in range(60):
        edit_positions = rng.sample(range(100), rng.randrange(6))
        texts.append(
            [
                f"edit{rng.randrange(2)}" if pos in edit_positions else base[pos]
                for pos in range(100)
            ]
        )
    texts += [sliding_source[start : start + 100] for start in range(0, 300, 12)]
    texts += [template + random_words(rng, rng.randrange(8, 14)) for _ in range(20)]
    # The slices share 30/40 and 29/40 shingles with the full text: at and just below the threshold.
    texts += [threshold_doc, threshold_doc[:34], threshold_doc[11:]]
    long_doc = random_words(rng, 30_000)
    texts += [long_doc, long_doc[:25_000], long_doc[6_000:], long_doc[:18_000]]
    strings = [
        *map(" ".join, texts),
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    rng.shuffle(strings)
    return list(enumerate(strings))


@pytest.mark.parametrize(
    "search",
    [MinHashSettings(), MinHashSettings(tile_rows=8), MinHashSettings(crowd_rows=10)],
    ids=["plain", "tiles", "crowds"],
)
def test_groups_match_brute_force(spark, search):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(create_corpus_df(spark, rows), search)
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (3, "x"), (3, "y"), (4, "y"), (5, None)]
    docs = create_corpus_df(spark, [*rows, (None, "z")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a b"), (3, "x"), (5, None)]
    )


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_bias_corrected_estimate_approximates_jaccard_similarity(bits):
    settings = MinHashSettings(shingle_words=1, bands=500, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 300))) for start in (0, 100, 200, 300)
    ]
    signatures = sketch(Texts.of(pa.array(texts)), settings)["features"]
    estimator = EstimatedJaccard(settings)
    similarities = estimator.similarity(estimator.differing(signatures[:1], signatures))
    assert similarities[0].tolist() == pytest.approx([1, 0.5, 0.2, 0], abs=0.07)
