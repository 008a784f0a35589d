"""Test winnowing-based decontamination against an exhaustive n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tests.llm.corpora import (
    create_corpus_df,
    normalize_rows,
    random_words,
    with_edge_case_rows,
)
from tests.support import assert_same_rows
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.runtime import create_local_dataframe


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[pos : pos + 10]].add(item_id)
    for doc_id, text in normalize_rows(rows):
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for pos in range(len(words)):
            for ngram in item_ids_by_ngram.keys() & {
                words[pos : pos + size] for size in range(1, 11)
            }:
                matched_positions.update(range(pos, pos + len(ngram)))
                matched_item_ids |= item_ids_by_ngram[ngram]
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(starts, ends, strict=True)
        ]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            map(str, matched_item_ids - {None})
        )


def make_contaminated_corpus():
    rng = random.Random(10)
    questions = [random_words(rng, count) for count in (*range(1, 13), 40, 40)] + [
        ["ha"] * 12
    ]
    items = [
        *enumerate(map(" ".join, questions)),
        (2, "ÉCOLE d'été"),
        (None, "no id"),
        (20, None),
    ]
    items += [(21, "?!"), items[12], (100, items[12][1])]
    texts = [
        random_words(rng, 3) + question + random_words(rng, 3) for question in questions
    ]
    texts += [question[1:] for question in questions]
    texts += [questions[13][pos : pos + size] for pos in range(30) for size in (9, 10)]
    texts += [
        ["ha"] * 500,
        random_words(rng, 40_000) + questions[12],
        ["École_D-été"],
        ["no", "id"],
    ]
    formatted_texts = (
        rng.choice([" ", ", ", "\n"]).join(words).replace("w", "W") for words in texts
    )
    return with_edge_case_rows(formatted_texts), items


def test_contamination_matches_brute_force(spark):
    rows, items = make_contaminated_corpus()
    result = find_contamination(create_corpus_df(spark, rows), benchmark(spark, items))
    assert_same_rows(result, brute_force_contamination(rows, items))


def test_drops_only_contaminated_and_null_id_rows(spark):
    docs = create_corpus_df(
        spark, [(1, "What is, Two?"), (1, "what is"), (2, None), (2, None), (None, "x")]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(7, "what is two")]))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "what is"), (2, None), (2, None)]
    )


def test_shared_prompt_does_not_cause_match_explosion(spark):
    """Matching the shared prompt separately for each item would produce five billion matches."""
    prompt = "choose the best answer to each of the following questions"
    benchmark_df = benchmark(
        spark, [(item_id, f"{prompt} {item_id}") for item_id in range(50_000)]
    )
    rows = [*enumerate([f"{prompt} " * 100] * 1000), (1000, "choose the best answer")]
    assert_same_rows(
        drop_contaminated(create_corpus_df(spark, rows), benchmark_df).select("doc_id"),
        [(1000,)],
    )


def test_empty_tables(spark):
    result = find_contamination(
        create_corpus_df(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(result, [(1, 2, 0, [], [])])
    assert (
        find_contamination(
            create_corpus_df(spark, []), benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
