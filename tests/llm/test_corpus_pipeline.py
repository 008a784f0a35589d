"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tests.llm.corpora import create_corpus_df
from tillhouse.runtime import checkpoint, create_local_dataframe

WORDS = "the a shop sells sends keeps red blue small large chairs lamps tables to from near us"


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    metadata_columns = {
        "lang": when(col("doc_id") != 2, "en"),
        "n_chars": length("text").cast("long"),
    }
    create_corpus_df(spark, doc_rows).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(13)
    first_text, second_text, third_text, question, long_text = (
        " ".join(rng.choices(WORDS.split(), k=count))
        for count in (200, 200, 200, 12, 50_000)
    )
    rows = [
        *[(1, first_text)] * 2,
        (2, long_text),
        (3, first_text + " lamps"),
        (4, f"{second_text} {question}"),
        (5, f"{third_text} password=madeupvalue"),
        *enumerate([None, "", "123 456"], 6),
        (None, second_text),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, question)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, results = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = checkpoint(stage(spark, docs, data_dir))
        results[name] = sorted(docs.collect())

    doc_ids = {name: [row.doc_id for row in result] for name, result in results.items()}
    assert doc_ids["language_id"] == [1, 1, 2, 3, 4, 5]
    assert doc_ids["near_dedup"] == [1, 2, 4, 5]
    assert (
        doc_ids["decontamination"]
        == doc_ids["secret_scan"]
        == sorted(set(doc_ids["packing"]))
        == [1, 2, 5]
    )
    redacted_row = results["secret_scan"][-1]
    assert redacted_row.text == f"{third_text} password=[REDACTED]"
    assert redacted_row.n_chars == len(redacted_row.text)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_text_produces_no_chunks(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).count() == 0
    )
