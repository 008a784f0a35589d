"""Test substring and suffix-array deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    normalize_rows,
    random_words,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, read_rows
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tillhouse.llm.texts import Texts
from tillhouse.llm.winnowing import winnow


def brute_force_repeats(rows, window_size, tokenize, detokenize):
    docs = [(doc_id, tokenize(text.encode())) for doc_id, text in normalize_rows(rows)]
    window_counts = Counter(
        tokens[pos : pos + window_size]
        for _, tokens in docs
        for pos in range(len(tokens) - window_size + 1)
    )
    for doc_id, tokens in docs:
        duplicate_mask = [False] * len(tokens)
        for pos in range(len(tokens) - window_size + 1):
            if window_counts[tokens[pos : pos + window_size]] > 1:
                duplicate_mask[pos : pos + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated = detokenize(
            [
                token
                for token, is_duplicate in zip(tokens, duplicate_mask, strict=True)
                if not is_duplicate
            ]
        )
        yield doc_id, len(tokens), sum(duplicate_mask), spans, deduplicated


def brute_force_word_repeats(rows, window_size):
    return brute_force_repeats(
        rows,
        window_size,
        lambda text: tuple(text.split()),
        lambda words: b" ".join(words).decode(),
    )


def brute_force_byte_repeats(rows, window_size):
    return brute_force_repeats(rows, window_size, bytes, bytes)


def make_repetitive_rows():
    rng = random.Random(1)
    passage = random_words(rng, 90)
    line = random_words(rng, 20)
    texts = [random_words(rng, 60) for _ in range(4)]
    for length in (33, 34, 35, 36, 50):
        shared_words = random_words(rng, length)
        texts += [
            random_words(rng, 9) + shared_words,
            shared_words + random_words(rng, 9),
        ]
    for _ in range(30):
        start = rng.randrange(50)
        texts.append(
            random_words(rng, 5)
            + passage[start : start + rng.randrange(25, 45)]
            + random_words(rng, 5)
        )
        texts.append(
            random_words(rng, 20, vocabulary=2)
            + line
            + random_words(rng, 20, vocabulary=2)
        )
    repeated_words = random_words(rng, 40)
    texts += [
        repeated_words + ["between"] + repeated_words,
        ["ab"] * 35,
        ["cd"] * 36,
        ["é", "x", "yy"] * 400,
    ]
    texts.append(random_words(rng, 40_000) + passage)
    formatted_texts = [
        "".join(word + rng.choice("      \n") for word in words) for words in texts
    ]
    return with_edge_case_rows(
        [*formatted_texts, "q" * 200, "r" * 201, "s" * 5000, "é" * 150 + "è", "é" * 100]
    )


@pytest.mark.parametrize("shard_excerpts", [3, 1000])
@pytest.mark.parametrize("min_words", [1, 35])
def test_repeated_passages_match_brute_force(spark, min_words, shard_excerpts):
    rows = make_repetitive_rows()
    result = remove_repeated_passages(
        create_corpus_df(spark, rows), min_words, shard_excerpts
    )
    assert_same_rows(result, brute_force_word_repeats(rows, min_words))


@pytest.mark.parametrize("shard_excerpts", [3, 1000])
@pytest.mark.parametrize("min_bytes", [30, 200])
def test_repeated_bytes_match_brute_force(spark, min_bytes, shard_excerpts):
    rows = make_repetitive_rows()
    result = remove_repeated_bytes(
        create_corpus_df(spark, rows), min_bytes, shard_excerpts
    )
    assert_same_rows(result, brute_force_byte_repeats(rows, min_bytes))


def test_repeated_bytes_match_brute_force_on_sample_corpus(spark, small_shop):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_shop, "documents")]
    assert_same_rows(
        remove_repeated_bytes(create_corpus_df(spark, rows)),
        brute_force_byte_repeats(rows, 200),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_corpus_df(
        spark, [(1, "a b"), (2, "c d"), (3, "a b c d x"), (4, "y b c d")]
    ).coalesce(1)
    deduplicated_df = remove_repeated_passages(docs, min_words=3).select(
        "doc_id", "kept"
    )
    assert_same_rows(deduplicated_df, [(1, "a b"), (2, "c d"), (3, "a x"), (4, "y")])


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_corpus_and_null_text(spark, operator):
    assert operator(create_corpus_df(spark, [])).count() == 0
    assert operator(create_corpus_df(spark, [(1, None)])).first()[:4] == (1, 0, 0, [])


def test_texts_are_shuffled_once(spark, small_shop, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_repeated_passages(
            spark.read.parquet(f"{small_shop}/documents.parquet")
        )
        result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


PIECES = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"the quick brown fox ", b"jumps over it. "]
)
REPETITIVE_TEXTS = st.lists(
    st.lists(PIECES, max_size=40).map(b"".join), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS)
def test_prefix_free_parsing_sorts_all_suffixes(strings):
    suffixes = [string[pos:] for string in strings for pos in range(len(string))]
    suffix_array = build_suffix_array(Texts.of(pa.array(strings)))
    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[pos] for pos in suffix_array] == sorted(suffixes)


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 6), st.integers(0, 20))
def test_identical_windows_select_same_anchor(strings, ngram_size, extra_length):
    window_size = ngram_size + extra_length
    data = b"".join(strings)
    anchor_by_window, window_count = {}, 0
    anchors = winnow(Texts.of(pa.array(strings)), ngram_size, window_size)
    for _, fingerprint, anchor_pos, start, end in zip(*anchors, strict=True):
        for pos in range(start, end - window_size + 1):
            anchor = (fingerprint, anchor_pos - pos)
            assert (
                anchor_by_window.setdefault(data[pos : pos + window_size], anchor)
                == anchor
            )
            window_count += 1
    assert window_count == sum(
        max(len(string) - window_size + 1, 0) for string in strings
    )
