"""Language identification with one unigram model per language over a fixed public vocabulary.

A model assigns a probability to each token. The probability of a word is the sum over all its
segmentations into tokens, and that of a text is the product over all its words. Words are
lowercased and delimited by ASCII digits and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, pmod, xxhash64

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.lattice import Lattice, Vocabulary
from tillhouse.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    split_text_batches,
)
from tillhouse.llm.texts import LETTERS, Texts, Words
from tillhouse.operators.rows import drop_rows_with_nulls
from tillhouse.runtime import checkpoint, create_local_dataframe

UNDETERMINED = "und"

# More distinct labels than this indicates bad input, and the models would be too big to broadcast.
MAX_LANGUAGES = 500

# Additive smoothing pseudocount, so that no token has zero probability.
_SMOOTHING = 0.05

# Text without spaces is scored in chunks of this size, which limits the lattice steps per batch.
_CHUNK_BYTES = 256

_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """A prior and a row of `log_probabilities` per language, followed by a background model.

    The background model is uniform over all tokens. It is never predicted, but it lowers the score
    of a text that matches none of the trained languages.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    rows_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit token probabilities to `text` and `lang` using expectation maximisation (EM).

    Rows with a null `lang` are ignored. If no labelled rows remain, the model has no languages.

    Args:
        vocabulary_path: path to a tiktoken rank file.
        rows_per_language: target sample size per language. Languages with more rows are
            downsampled to about this many by hashing `doc_id`. Sampled texts are not truncated,
            and the priors are computed from all labelled rows.
    """
    spark = docs.sparkSession
    labelled_df = drop_rows_with_nulls(
        docs.select("doc_id", "lang", "text"), "doc_id", "lang"
    )
    labels = labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages_df = create_local_dataframe(
        spark,
        [(*label, index) for index, label in enumerate(labels)],
        "lang string, rows long, language int",
    )
    is_sampled = pmod(xxhash64("doc_id"), "rows") < rows_per_language
    sample_df = labelled_df.join(broadcast(languages_df), "lang").filter(is_sampled)
    word_counts_df = checkpoint(
        map_batches(
            sample_df.select("language", "text"),
            _count_words,
            "language int, text binary, count long",
        )
        .groupBy("language", "text")
        .agg(F.sum("count").alias("count"))
    )

    vocabulary = Vocabulary.from_rank_file(vocabulary_path)
    zero_counts = np.zeros((len(labels) + 1, vocabulary.size))
    model = LanguageModel(
        vocabulary,
        tuple(label.lang for label in labels),
        _smoothed_log_probabilities(
            np.array([*(label["count"] for label in labels), 1])
        ),
        _smoothed_log_probabilities(zero_counts),
    )
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, spark.sparkContext.broadcast(model))
        expected_counts_df = map_batches(
            word_counts_df, e_step, "cell long, count double"
        )
        flat_indices, totals = (
            expected_counts_df.groupBy("cell").sum("count").toArrow().columns
        )
        counts = np.bincount(
            flat_indices.to_numpy(), totals.to_numpy(), zero_counts.size
        )
        model = replace(
            model,
            log_probabilities=_smoothed_log_probabilities(
                counts.reshape(zero_counts.shape)
            ),
        )
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct with the most likely `lang` for the full text and its posterior `score`.

    Ties go to the first language in sort order. The result is `UNDETERMINED` with a score of 0 if
    the text is null or has no letters, or if the model has no languages.
    """
    predict = partial(_predict, spark.sparkContext.broadcast(model))
    # Each distinct word is scored once per sub-batch, so using full batches avoids repeated work.
    return make_text_udf(spark, predict, "lang string, score double", BATCH_BYTES)(text)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, preserving all columns.

    If the model has no languages, scoring is skipped and any text containing a letter is accepted.
    """
    with_letters_df = docs.filter(isnotnull("doc_id") & col("text").rlike(r"\p{L}"))
    if not model.languages:
        return with_letters_df
    return with_letters_df.filter(
        predict_language(docs.sparkSession, model, "text")["score"] >= min_score
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _to_string_array(texts: Texts) -> pa.Array:
    return texts.to_arrow().view(pa.large_string())


def _chunk_words(words: Texts) -> tuple[Texts, np.ndarray]:
    """Lowercase words and split long ones, returning the chunks and each chunk's word index."""
    words = Texts.of(pc.utf8_lower(_to_string_array(words)))
    chunk_counts = -(-np.diff(words.bounds) // _CHUNK_BYTES)
    word_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
    starts = words.bounds[word_indices] + _CHUNK_BYTES * concat_ranges(0, chunk_counts)
    return Texts(words.symbols, np.append(starts, words.bounds[-1])), word_indices


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        words = Words.of(texts, LETTERS)
        unique_words, word_ids = words.distinct()
        languages = (
            batch["language"]
            .to_numpy()
            .astype(np.int64)[offsets_to_row_indices(words.bounds)]
        )
        packed_keys, counts = np.unique(languages << 32 | word_ids, return_counts=True)
        word_texts = unique_words.to_arrow().take(packed_keys & 2**32 - 1)
        yield {"language": packed_keys >> 32, "text": word_texts, "count": counts}


def _compute_expected_counts(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    model: LanguageModel = shared.value
    totals = np.zeros_like(model.log_probabilities)
    for batch, _ in split_text_batches(batches, _LATTICE_BYTES):
        for language in batch["language"].unique().to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language))
            chunks, word_indices = _chunk_words(Texts.of(language_batch["text"]))
            totals[language] += Lattice(model.vocabulary, chunks).expected_counts(
                model.log_probabilities[language],
                language_batch["count"].to_numpy()[word_indices],
            )
    flat_indices = np.flatnonzero(totals)
    yield {"cell": flat_indices, "count": totals.ravel()[flat_indices]}


def _predict(shared: Broadcast, texts: Texts) -> Columns:
    model: LanguageModel = shared.value
    words = Words.of(texts, LETTERS)
    unique_words, word_ids = words.distinct()
    chunks, word_indices = _chunk_words(unique_words)
    chunk_scores = [np.empty((len(model.log_priors), 0))]
    for chunk_batch in chunks.portions(_LATTICE_BYTES):
        lattice = Lattice(model.vocabulary, chunk_batch)
        chunk_scores.append(
            [lattice.log_likelihoods(row) for row in model.log_probabilities]
        )

    rows = offsets_to_row_indices(words.bounds)
    word_scores = (
        np.bincount(word_indices, scores) for scores in np.hstack(chunk_scores)
    )
    text_scores = np.array(
        [np.bincount(rows, scores[word_ids], len(texts)) for scores in word_scores]
    )
    log_joint = text_scores + model.log_priors[:, None]
    posteriors = np.exp(log_joint - np.logaddexp.reduce(log_joint))

    has_letter = pc.match_substring_regex(_to_string_array(texts), r"\pL").to_numpy(
        zero_copy_only=False
    )
    predicted = log_joint[:-1].argmax(axis=0) if model.languages else -1
    predicted = np.where(has_letter, predicted, -1)
    return {
        "lang": pa.array(np.array([*model.languages, UNDETERMINED], object)[predicted]),
        "score": np.where(
            predicted < 0, 0.0, posteriors[predicted, np.arange(len(texts))]
        ),
    }
