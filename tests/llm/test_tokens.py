"""Tests that encoding, counting and storing token ids match the tokenizer library."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    normalize_rows,
    pack_token_ids,
    with_edge_case_rows,
)
from tests.support import assert_same_rows
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillhouse.llm.texts import Texts
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizer import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,!'\x00\x1c\x85\xa0 　́ÀßÿΣİ×÷|<_漢🙂7",
    *(
        "  ",
        " the",
        "Word",
        "'s",
        "'ll",
        "é",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "x" * 30,
    ),
]


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return encoder(name).library.encode(text, add_special_tokens=False).ids


def make_random_text_rows():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=count))
        for count in (5, 20, 21, 22, 100, 20_000)
    ]
    return with_edge_case_rows(
        [*texts, "lead in " + "漢" * 300 + " and out", "ab " * 21 + "c", " " * 90]
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_cached_encoding_matches_library(name, texts):
    assert encoder(name).can_cut
    encoded = encoder(name).encode(Texts.of(pa.array(texts, pa.string())))
    assert encoded.to_arrow().to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_text_is_not_split_when_tokenizer_has_no_known_safe_boundaries():
    tokenizer_json = encoder(BYTE_TOKENIZER).library.to_str()
    prefix_encoder = Encoder(
        tokenizer_json.replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    assert not prefix_encoder.can_cut
    ids, _ = prefix_encoder.encode(Texts.of(pa.array(["one, two.\nthree"])))
    assert ids.tolist() == prefix_encoder.library.encode("one, two.\nthree").ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rows = make_random_text_rows()
    rows.append(rows[4])
    docs_df = create_corpus_df(spark, rows)
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(name), chunk_bytes=64, overlap_bytes=16
    )
    expected = [
        (doc_id, len(text.encode()), len(reference_token_ids(name, text)))
        for doc_id, text in normalize_rows(rows)
    ]
    assert_same_rows(counts_df, expected)


def test_token_files_round_trip_in_order(spark, tmp_path, settings):
    rows = make_random_text_rows()
    output_dir = str(tmp_path / "ids")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_corpus_df(spark, rows),
            output_dir,
            resolve_tokenizer_path(WORD_TOKENIZER),
            1,
            10,
        )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    end_offsets = list(accumulate(len(row.ids) // 4 for row in stored_rows))
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    expected = [
        (doc_id, pack_token_ids([*reference_token_ids(WORD_TOKENIZER, text), 1]))
        for doc_id, text in normalize_rows(rows)
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)


def test_empty_corpus(spark, tmp_path):
    docs_df = create_corpus_df(spark, [])
    output_dir = str(tmp_path / "ids")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(docs_df, output_dir, tokenizer_path, end_id=1)
    assert (
        read_token_files(spark, output_dir).count()
        == count_tokens(docs_df, tokenizer_path).count()
        == 0
    )


@pytest.mark.parametrize("count", [1, 2, 255, 257, 5000, 1_500_000])
@pytest.mark.parametrize("alphabet", [1, 3, 2**20])
def test_blocks_round_trip(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_model_order_improves_compression():
    def bits_per_id(ids):
        assert np.array_equal(decode_block(block := encode_block(ids)), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(3)
    assert 6 < bits_per_id(rng.integers(64, size=200_000)) < 6.4
    assert bits_per_id(rng.geometric(0.5, size=200_000)) < 2.4
    assert bits_per_id(np.tile(rng.permutation(64), 3000)) < 0.6
    # Fibonacci modulo 64 needs an order-2 context: one id barely predicts the next, two determine it.
    fibonacci = [0, 1]
    while len(fibonacci) < 200_000:
        fibonacci.append(sum(fibonacci[-2:]) % 64)
    assert bits_per_id(np.array(fibonacci)) < 0.6


def test_decoding_corrupt_block_raises():
    block = encode_block(np.arange(300) % 7)
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
