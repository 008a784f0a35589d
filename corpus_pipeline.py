"""From a raw corpus to packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the documents and benchmark tables.
All stages except the last preserve the schema of `docs`, including any extra columns. Rows with a
null `doc_id` are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, zeroifnull

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import drop_unidentified, train_language_model
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from tillhouse.llm.queries import (
    BYTE_TOKENIZER,
    MULTILINGUAL_VOCABULARY,
    SEQUENCE_TOKENS,
    read_table,
)
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.tokenizer import resolve_tokenizer_path
from tillhouse.runtime import build_session, checkpoint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop low-confidence documents.

    Documents whose text is null or has no letters are dropped. A missing or incorrect label
    does not by itself cause a document to be dropped.
    """
    model = train_language_model(docs, resolve_tokenizer_path(MULTILINGUAL_VOCABULARY))
    return drop_unidentified(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id` per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Rows without secrets and null values are unchanged."""
    text_length = zeroifnull(length("text"))
    unredacted_df = docs.filter(isnotnull("doc_id")).withColumn(
        "n_chars", col("n_chars") - text_length
    )
    return redact_secrets(unredacted_df).withColumn(
        "n_chars", col("n_chars") + text_length
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1,024-token sequence.

    Every document ends with token ID 0, so a null or empty text yields one chunk of length 1.
    """
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return assign_chunks_to_sequences(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
