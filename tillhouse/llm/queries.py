"""Queries that run each operator on full tables and replace large outputs with digests.

The data directory contains documents.parquet, embeddings.parquet and benchmark.parquet. The digests
allow a row-by-row comparison of two runs or two implementations. Vocabularies are read from
`tokenizer_dir`, which defaults to the directory given by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    isnotnull,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.ball_tree import quantize, top_inner_products
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_id import predict_language, train_language_model
from tillhouse.llm.minhash import find_near_duplicate_groups
from tillhouse.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from tillhouse.llm.secret_scan import BASE_RULES, find_secrets
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizer import ID_BYTES, resolve_tokenizer_path
from tillhouse.runtime import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words; return each document's word counts and remaining-text digest."""
    result = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return each document's counts and remaining-bytes digest."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back and summarise each one."""
    output_dir = new_scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        floor(length("ids") / ID_BYTES).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (similarity >= 0.75 on five-word shingles)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, end_id=0, capacity=SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return assign_chunks_to_sequences(chunk_metadata, SEQUENCE_TOKENS)


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents").filter(isnotnull("doc_id"))
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    vocab_path = resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    prediction = predict_language(
        spark, train_language_model(docs.filter(~is_held_out), vocab_path), "text"
    )
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a 512-token context limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and digest for base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
