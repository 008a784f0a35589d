"""Detect benchmark contamination in a training corpus using winnowing fingerprints.

Both inputs keep only the minimum n-gram hash of each word window. Identical windows select the same
n-gram, so there are no false negatives. Matching fingerprints are then expanded to their
surrounding windows, which are compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from tillhouse.llm.arrays import build_list_array, concat_ranges
from tillhouse.llm.tasks import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    select_keyed_texts,
    get_doc_keys,
    map_batches,
    materialize_join_keys,
    split_text_batches,
)
from tillhouse.llm.texts import NO_PUNCTUATION, Words
from tillhouse.llm.winnowing import Anchors, winnow
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint, checkpoint_and_measure

# The broadcast bitmap has one bit per fingerprint prefix: 8 MB regardless of benchmark size. It is
# only an optimisation that drops fingerprints that cannot match before the join.
_PREFILTER_BITS = 26

_HITS_SCHEMA = (
    "array<struct<length: int, fingerprint: long, start: long, excerpt: string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence in `docs` of `window_words` consecutive words from a benchmark item.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. An
    item shorter than `window_words` forms one window; null or empty text has none. Items with the
    same `item_id` are reported once. Items with a null id still produce hits but are omitted from
    `items`. Duplicate documents each get their own output row.

    Returns:
        One row per document: `doc_id`, `n_words`, `n_hit` (matched word count), `spans` (maximal
        matched word ranges, end exclusive) and `items` (sorted matching item ids, as strings).
    """
    scanned_docs, matches = _match_benchmark_windows(docs, benchmark, window_words)
    hit_positions = flatten(
        collect_set(sequence("start", col("start") + col("length") - 1))
    )
    hits_per_doc = matches.groupBy(*DOC_KEY).agg(
        sort_array(array_distinct(hit_positions)).alias("hit"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    return (
        scanned_docs.join(hits_per_doc, DOC_KEY, "left")
        .withColumns({name: coalesce(name, array()) for name in ("hit", "items")})
        .select(
            "doc_id",
            "n_words",
            size("hit").cast("long").alias("n_hit"),
            _consecutive_ranges(col("hit")).alias("spans"),
            "items",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` hits, preserving all columns."""
    # Null out item ids so a window shared by many items is joined once instead of once per item.
    benchmark_without_ids = benchmark.select(lit(None).alias("item_id"), "text")
    _, matches = _match_benchmark_windows(docs, benchmark_without_ids, window_words)
    contaminated_keys = materialize_join_keys(matches.select(*DOC_KEY).distinct())
    join_condition = (docs["doc_id"] == contaminated_keys["doc_id"]) & (
        F.hash(docs["text"]) == contaminated_keys["variant"]
    )
    return docs.filter(isnotnull("doc_id")).join(
        contaminated_keys, join_condition, "left_anti"
    )


def _match_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their `n_words`, and all benchmark window matches within them."""
    windows, metrics = checkpoint_and_measure(
        map_batches(
            benchmark.select(col("item_id").cast("string"), "text"),
            partial(_extract_benchmark_windows, window_words),
            "item_id string, length int, fingerprint long, window string",
        ).distinct(),
        lengths=collect_set("length"),
    )
    prefilter = docs.sparkSession.sparkContext.broadcast(_build_prefilter(windows))
    scanned_docs = checkpoint(
        map_batches(
            select_keyed_texts(docs),
            partial(
                _find_document_hits,
                sorted({window_words, *metrics["lengths"]}),
                prefilter,
            ),
            f"{DOC_KEY_SCHEMA}, n_words long, hits {_HITS_SCHEMA}",
        )
    )
    join_keys = ["length", "fingerprint"]
    candidate_hits = scanned_docs.select(*DOC_KEY, inline("hits"))
    hits = lookup(
        candidate_hits, windows.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    shift, length = col("shift"), col("length")
    candidate_windows = (
        hits.withColumn("words", split("excerpt", " "))
        .withColumn("shift", explode(sequence(lit(0), size("words") - length)))
        .select(
            *DOC_KEY,
            *join_keys,
            (col("start") + shift).alias("start"),
            array_join(F.slice("words", shift + 1, length), " ").alias("window"),
        )
    )
    return scanned_docs, lookup(
        candidate_windows, windows, [*join_keys, "window"], "inner"
    )


def _compute_fingerprints(words: Words, length: int) -> Anchors:
    return winnow(words, gram=length // 2 + 1, window=length)


def _extract_benchmark_windows(
    window_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches, 2**17):
        words = Words.of(texts, NO_PUNCTUATION)
        lengths = np.minimum(np.diff(words.bounds), window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            anchors = _compute_fingerprints(words, length)
            window_counts = (anchors.end - anchors.start - length + 1) * (
                lengths[anchors.row] == length
            )
            starts = concat_ranges(anchors.start, window_counts)
            yield {
                "item_id": batch["item_id"].take(np.repeat(anchors.row, window_counts)),
                "length": np.full(len(starts), length),
                "fingerprint": np.repeat(anchors.fingerprint, window_counts),
                "window": words.slices(starts, starts + length).to_arrow(),
            }


def _build_prefilter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap of the benchmark's fingerprint prefixes."""
    nonzero_entries = (
        windows.select(
            shiftrightunsigned("fingerprint", 64 - _PREFILTER_BITS).alias("bit")
        )
        .groupBy(shiftright("bit", 6).alias("at"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**_PREFILTER_BITS // 64, np.int64)
    bitmap[nonzero_entries["at"].to_numpy()] = nonzero_entries["bits"].to_numpy()
    return bitmap


def _find_document_hits(
    lengths: Sequence[int], sieve: Broadcast, batches: Batches
) -> Iterator[Columns]:
    def prefilter_fingerprints(words: Words, length: int) -> np.ndarray:
        row, fingerprint, _, start, end = _compute_fingerprints(words, length)
        bit_index = fingerprint >> 64 - _PREFILTER_BITS & 2**_PREFILTER_BITS - 1
        is_candidate = sieve.value[bit_index >> 6] >> (bit_index & 63) & 1 == 1
        return np.stack([row, np.full_like(row, length), fingerprint, start, end])[
            :, is_candidate
        ]

    for batch, texts in split_text_batches(batches):
        words = Words.of(texts, NO_PUNCTUATION)
        hits = np.hstack([prefilter_fingerprints(words, length) for length in lengths])
        row, length, fingerprint, start, end = hits[:, np.argsort(hits[0])]
        hits_per_doc = build_list_array(
            row,
            len(batch),
            length=length,
            fingerprint=fingerprint,
            start=start - words.bounds[row],
            excerpt=words.slices(start, end).to_arrow(),
        )
        yield get_doc_keys(batch) | {
            "n_words": np.diff(words.bounds),
            "hits": hits_per_doc,
        }


def _consecutive_ranges(values: Column) -> Column:
    """Collapse consecutive values of a sorted array into `start`, `end` (exclusive) ranges."""
    run_starts = F.filter(values, lambda x, i: ~get(values, i - 1).eqNullSafe(x - 1))
    run_ends = F.filter(values, lambda x, i: ~get(values, i + 1).eqNullSafe(x + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
