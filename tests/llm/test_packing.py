"""Test that packing places each token once, leaves no gaps and minimizes padding per sequence."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_corpus_df,
    normalize_rows,
    pack_token_ids,
    random_words,
    with_edge_case_rows,
)
from tests.support import assert_same_rows
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    plan_packing_patterns,
)
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.tokenizer import resolve_tokenizer_path


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_sequence_has_minimal_padding(lengths):
    remaining = Counter(lengths)
    for pattern in plan_packing_patterns(Counter(lengths), 30):
        for _ in range(pattern.sequences):
            longest, *other_lengths = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert sum(pattern.pieces.elements()) == max(subset_sums)
            assert pattern.pieces <= remaining
            remaining -= pattern.pieces
    assert not remaining


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(4)
    histogram = {length: rng.randrange(10**12) for length in range(1, 257)}
    assert len(list(plan_packing_patterns(histogram, 256))) < 1000


def test_rejects_chunks_exceeding_capacity():
    with pytest.raises(ValueError, match="lengths from 1 to 8"):
        list(plan_packing_patterns({9: 1}, 8))


def test_sequences_contain_each_token_exactly_once(spark):
    rng = random.Random(5)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    texts = [" ".join(random_words(rng, count)) for count in (*range(1, 40), 3000)]
    rows = with_edge_case_rows(
        [*texts, *["the same length"] * 30, " a" * 31, " a" * 32]
    )
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(
            create_corpus_df(spark, rows), tokenizer_path, end_id=0, capacity=32
        ),
        32,
    )
    chunks = assigned_df.orderBy("sequence_id", "offset").collect()

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 32]),
            len(ids),
            pack_token_ids(ids[start : start + 32]),
        )
        for doc_id, text in normalize_rows(rows)
        for ids in [[*reference_tokenizer.encode(text).ids, 0]]
        for start in range(0, len(ids), 32)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    sequences = (
        assemble_sequences(assigned_df, 32, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence_id, group in groupby(chunks, lambda chunk: chunk.sequence_id):
        sequence_chunks = list(group)
        padding = 32 - sum(chunk.length for chunk in sequence_chunks)
        assert [chunk.offset for chunk in sequence_chunks] == [
            0,
            *accumulate(c.length for c in sequence_chunks[:-1]),
        ]
        assert padding >= 0
        assert sequences[sequence_id].ids == b"".join(
            c.ids for c in sequence_chunks
        ) + pack_token_ids([70_000] * padding)


def test_preserves_extra_chunk_columns(spark):
    chunks_df = spark.range(4).select(col("id").alias("doc_id"), lit(0).alias("start"))
    extra_columns = dict.fromkeys(
        ("length", "number", "piece", "first", "offset"), lit(4)
    )
    assigned_df = assign_chunks_to_sequences(
        chunks_df.withColumns(extra_columns), capacity=8
    )
    expected = [
        (4, 4, 4, sequence_id, offset) for sequence_id in (0, 1) for offset in (0, 4)
    ]
    assert_same_rows(assigned_df.drop("doc_id", "start", "length"), expected)


def test_skewed_chunk_lengths_are_balanced_across_partitions(spark, settings):
    length = when(col("id") % 2 == 0, 256).otherwise(col("id") % 16)
    chunks_df = (
        spark.range(40_000)
        .select("id", lit(0), length)
        .toDF("doc_id", "start", "length")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(shuffle_conf):
        assigned_pdf = (
            assign_chunks_to_sequences(chunks_df, 256)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    tokens_per_partition = assigned_pdf.groupby("task")["length"].sum()
    assert tokens_per_partition.max() < 1.25 * tokens_per_partition.sum() / 32
    assert not assigned_pdf.duplicated(["sequence_id", "offset"]).any()


def test_empty_corpus(spark):
    chunks_df = tokenize_and_chunk(
        create_corpus_df(spark, []),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
        capacity=32,
    )
    assert assign_chunks_to_sequences(chunks_df, 32).count() == 0
