"""Test lattice sums over all segmentations, and language identification on synthetic languages."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import create_corpus_df
from tests.support import assert_same_rows
from tillhouse.llm.language_id import (
    drop_unidentified,
    predict_language,
    train_language_model,
)
from tillhouse.llm.lattice import Lattice, Vocabulary
from tillhouse.llm.queries import MULTILINGUAL_VOCABULARY
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokenizer import resolve_tokenizer_path

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"aba",
    b"bab",
    b"abcab",
    b"cc",
]
WORDS = [b"abab", b"a", b"abcabccab", b"xyz", b"bababa"]
SYLLABLES = [["ka", "lo", "mi", "tu"], ["sch", "ür", "ent", "berg"]]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_matches_brute_force_segmentation():
    probabilities = np.random.default_rng(11).dirichlet(np.ones(len(PIECES)))
    weights = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    counts = np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights, strict=True):
        likelihoods.append(
            sum(
                probabilities[segmentation].prod()
                for segmentation in enumerate_segmentations(word)
            )
        )
        for segmentation in enumerate_segmentations(word):
            np.add.at(
                counts,
                segmentation,
                weight * probabilities[segmentation].prod() / likelihoods[-1],
            )

    lattice = Lattice(Vocabulary(PIECES), Texts.of(pa.array(WORDS)))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(probabilities), weights) == pytest.approx(
        counts
    )


def train(spark, texts):
    """Train a model with even IDs labelled "aa", odd IDs labelled "bb" and ID 0 unlabelled."""
    label = when(col("doc_id") % 2 == 1, "bb").when(col("doc_id") > 0, "aa")
    docs = create_corpus_df(spark, list(enumerate(texts))).withColumn("lang", label)
    return train_language_model(
        docs, resolve_tokenizer_path(MULTILINGUAL_VOCABULARY), rows_per_language=15
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    texts = [
        " ".join("".join(rng.choices(SYLLABLES[doc_id % 2], k=3)) for _ in range(200))
        for doc_id in range(40)
    ]
    return train(spark, [*texts, None, ""])


def test_prediction_uses_full_text(spark, model):
    rows = [
        (1, "KALOMI tuka"),
        (2, "Schürent, bergsch!"),
        (3, "kalomi " * 10_000 + "schürberg " * 300_000),
        (4, "kalo" * 5000),
        *enumerate([None, "", "12 345 ?! € 🙂"], 5),
    ]
    prediction_col = predict_language(spark, model, "text")
    predictions = dict(
        create_corpus_df(spark, rows).select("doc_id", prediction_col).collect()
    )
    assert [predictions[doc_id].lang for doc_id, _ in rows] == [
        "aa",
        "bb",
        "bb",
        "aa",
        *["und"] * 3,
    ]
    assert [round(predictions[doc_id].score, 2) for doc_id, _ in rows] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_drops_documents_with_unidentified_language(spark, model):
    rows = [
        (1, "mitu kalo"),
        (1, "mitu kalo"),
        (2, "совсем другой язык"),
        (3, None),
        (4, "1 2 3"),
    ]
    docs = create_corpus_df(spark, [*rows, (None, "kalo")])
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert_same_rows(identified_df.select("doc_id", "text"), rows[:2])


def test_tie_resolves_to_first_language(spark):
    tied_model = train(spark, ["", "same words " * 500, "same words " * 500])
    prediction = (
        create_corpus_df(spark, [(1, "same")])
        .select(predict_language(spark, tied_model, "text"))
        .first()[0]
    )
    assert prediction.lang == "aa" and math.isclose(prediction.score, 0.5, abs_tol=0.01)


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = train(spark, [])
    docs = create_corpus_df(spark, [(1, "words"), (2, "123")])
    assert_same_rows(
        docs.select(predict_language(spark, empty_model, "text")["lang"]),
        [("und",)] * 2,
    )
    assert_same_rows(drop_unidentified(docs, empty_model).select("doc_id"), [(1,)])
