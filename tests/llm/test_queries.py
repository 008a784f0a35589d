"""Test the full-table queries on sample data against SQL or Python reference implementations."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_corpus_df, pack_token_ids
from tests.support import assert_same_rows, assert_same_table, read_rows
from tillhouse.llm import queries
from tillhouse.llm.tokenizer import resolve_tokenizer_path
from tillhouse.plain_sql import load_job_sql


def reference_token_ids(data_dir, tokenizer_name):
    docs = sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode
    return {
        doc["doc_id"]: encode(doc["text"], add_special_tokens=False).ids for doc in docs
    }


def checksum(ids):
    return zlib.crc32(pack_token_ids(ids))


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.near_duplicates,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, medium_shop, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{medium_shop}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_job_sql(query)).to_arrow_table()
    assert_same_table(query(spark, medium_shop), expected)


def test_stored_token_ids(spark, small_shop):
    ids_by_doc = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in reference_token_ids(
            small_shop, queries.WORD_TOKENIZER
        ).items()
    }
    lengths = list(map(len, ids_by_doc.values()))
    starts = accumulate(lengths[:-1], initial=0)
    expected = zip(
        ids_by_doc, starts, lengths, map(checksum, ids_by_doc.values()), strict=True
    )
    assert_same_rows(queries.stored_token_ids(spark, small_shop), expected)


def test_packed_pieces(spark, small_shop):
    ids_by_doc = {
        doc_id: [*token_ids, 0]
        for doc_id, token_ids in reference_token_ids(
            small_shop, queries.BYTE_TOKENIZER
        ).items()
    }
    chunks = queries.packed_pieces(spark, small_shop).collect()
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == checksum(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids)
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_document_token_counts(spark, small_shop):
    ids_by_doc = reference_token_ids(small_shop, queries.BYTE_TOKENIZER)
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), token_count, token_count > 512)
        for doc in read_rows(small_shop, "documents")
        for token_count in [len(ids_by_doc[doc["doc_id"]])]
    ]
    assert_same_rows(queries.document_token_counts(spark, small_shop), expected)


def test_language_prediction_accuracy_on_holdout_set(spark, medium_shop):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(medium_shop, "documents")}
    rows = queries.predicted_languages(spark, medium_shop).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_secret_spans(spark, medium_shop):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(medium_shop, "documents")}
    rows = queries.secret_spans(spark, medium_shop).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        assert row.n_hex == len(re.findall("[0-9a-f]{32,}", texts[row.doc_id]))
        assert row.n_access == len(re.findall("AKIA[A-Z0-9]{12,}", texts[row.doc_id]))
        base_spans = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()


def test_secret_spans_cover_whole_assignments(spark, tmp_path):
    # These are fake credentials for testing.
    cases = [
        ("é🙂 PassWord' = 'hunter2hunter2'", (1, 0, 0), "assign:3:30"),
        ("token=" + "ab" * 16, (1, 0, 1), "assign:0:38,hex:6:38"),
        ("secret: AKIA" + "Z" * 12, (1, 1, 0), "assign:0:24,access:8:24"),
        ("0" * 31 + "apikey=12345678", (1, 0, 1), "hex:0:32,assign:31:46"),
        ("password = 1234567", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs = create_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
