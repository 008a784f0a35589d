"""The Spark plan shared by substring and suffix-array deduplication.

A window is a fixed number of consecutive units (words or bytes). Winnowing selects the same anchor
for identical windows, so sharding the corpus by anchor co-locates all duplicates:

1. Count the anchors. Windows whose anchor occurs only once are unique and are not shuffled.
2. For each remaining anchor, shuffle the excerpt containing its windows to the anchor's shard.
3. Find the identical windows within each shard using a `Matcher`.
4. Join the duplicates back to their documents, merge them into maximal spans and remove them.

Skewed anchors are salted across several shards. Each of those shards also emits one digest per
distinct window, so that duplicates which occur only across shards are still found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    merge_spans,
    build_list_array,
    offsets_to_row_indices,
    row_indices_at,
    run_offsets,
    flatten_list_array,
)
from tillhouse.llm.tasks import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    select_keyed_texts,
    get_doc_keys,
    map_batches,
    map_groups,
    split_text_batches,
)
from tillhouse.llm.texts import Texts, Words
from tillhouse.llm.winnowing import winnow
from tillhouse.operators.joins import lookup
from tillhouse.runtime import checkpoint

SHARD_EXCERPTS = 2048

_SLICES_PER_BATCH = 4096
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_units long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


class Matcher(Protocol):
    """Interface for finding identical windows among a shard's excerpts."""

    window: int
    gram: int

    def units(self, texts: Texts) -> Texts | Words:
        """Convert texts to the units (bytes or words) that make up a window."""

    def classify(self, excerpts: Texts | Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start and a small class id shared only by identical windows."""


def remove_repeated_spans(
    docs: DataFrame, matcher: Matcher, shard_excerpts: int
) -> DataFrame:
    """Return each document's `n_units`, `n_removed`, `removed` duplicate spans and `kept` bytes."""
    texts = select_keyed_texts(docs)
    anchors = checkpoint(
        map_batches(
            texts,
            partial(_find_anchors, matcher),
            f"{_SPAN_SCHEMA}, anchor long, hits int",
        )
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("hits").alias("hits"),
            ceil(F.count("*") / shard_excerpts).alias("shards"),
        )
        .filter(col("hits") > 1)
    )
    seeds = (
        lookup(anchors.drop("hits"), repeated_anchors.drop("hits"), "anchor", "inner")
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "end", "anchor", "shards")).alias("seeds"))
    )
    excerpts = map_batches(
        texts.join(seeds, DOC_KEY),
        partial(_extract_excerpts, matcher),
        f"{DOC_KEY_SCHEMA}, start int, anchor long, shards long, text binary",
    )
    matches = map_groups(
        excerpts.withColumn("shard", pmod(xxhash64(*DOC_KEY, "start"), col("shards"))),
        ["anchor", "shard"],
        partial(_find_matches, matcher),
        f"{_SPAN_SCHEMA}, digest binary",
        _SLICES_PER_BATCH,
    )
    # A digest has at most one row per shard. Null digests mark confirmed matches, which are kept.
    is_confirmed = isnull("digest")
    digest_window = Window.partitionBy(
        "digest", when(is_confirmed, F.hash("doc_id", "start"))
    )
    repeated_spans = (
        matches.withColumn(
            "repeated", is_confirmed | (F.count("*").over(digest_window) > 1)
        )
        .filter("repeated")
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    # Both joins with the texts are part of one query, so Spark shuffles the texts only once.
    return map_batches(
        texts.join(repeated_spans, DOC_KEY, "left"),
        partial(_remove_spans, matcher),
        _RESULT_SCHEMA,
    )


def _find_anchors(matcher: Matcher, batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        units = matcher.units(texts)
        anchors = winnow(units, matcher.gram, matcher.window)
        start = anchors.start - units.bounds[anchors.row]
        end = anchors.end - units.bounds[anchors.row]
        # Periodic text selects the same n-gram repeatedly, so merge such neighbours into one excerpt.
        runs = run_offsets(anchors.row, anchors.fingerprint, start // matcher.window)
        first, last = runs[:-1], runs[1:] - 1
        yield get_doc_keys(batch, anchors.row[first]) | {
            "start": start[first],
            "end": end[last],
            "anchor": anchors.fingerprint[first],
            "hits": np.diff(runs),
        }


def _extract_excerpts(matcher: Matcher, batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        units = matcher.units(texts)
        seeds, offsets = flatten_list_array(batch["seeds"])
        rows = offsets_to_row_indices(offsets)
        for chunk in _batch_slices(len(rows)):
            start, end, anchor, n_shards = (
                field.to_numpy() for field in seeds[chunk].flatten()
            )
            doc_offsets = units.bounds[rows[chunk]]
            yield get_doc_keys(batch, rows[chunk]) | {
                "start": start,
                "anchor": anchor,
                "shards": n_shards,
                "text": units.slices(doc_offsets + start, doc_offsets + end).to_arrow(),
            }


def _find_matches(matcher: Matcher, batch: pa.RecordBatch) -> Iterator[Columns]:
    excerpts = matcher.units(Texts.of(batch["text"]))
    starts, class_ids = matcher.classify(excerpts)
    offset_shifts = batch["start"].to_numpy() - excerpts.bounds[:-1]

    def build_spans(start: np.ndarray, end: np.ndarray, digests: pa.Array) -> Columns:
        rows = row_indices_at(excerpts.bounds, start)
        start = start + offset_shifts[rows]
        end = end + offset_shifts[rows]
        return get_doc_keys(batch, rows) | {
            "start": start,
            "end": end,
            "digest": digests,
        }

    is_repeated = np.zeros(excerpts.bounds[-1], bool)
    is_repeated[starts] = np.bincount(class_ids)[class_ids] > 1
    boundaries = np.union1d(run_offsets(is_repeated), excerpts.bounds)
    runs = np.flatnonzero(is_repeated[boundaries[:-1]])
    yield build_spans(
        boundaries[runs], boundaries[runs + 1] + matcher.window - 1, pa.nulls(len(runs))
    )

    is_salted = np.repeat(batch["shards"].to_numpy() > 1, np.diff(excerpts.bounds))[
        starts
    ]
    distinct_starts = starts[is_salted][
        np.unique(class_ids[is_salted], return_index=True)[1]
    ]
    for chunk in _batch_slices(len(distinct_starts)):
        start, end = distinct_starts[chunk], distinct_starts[chunk] + matcher.window
        digests = list(map(xxhash.xxh3_128_digest, excerpts.slices(start, end)))
        yield build_spans(start, end, pa.array(digests))


def _remove_spans(matcher: Matcher, batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        units = matcher.units(texts)
        spans, offsets = flatten_list_array(batch["spans"])
        rows, start, end = merge_spans(
            offsets_to_row_indices(offsets), *map(np.asarray, spans.flatten())
        )
        doc_offsets = units.bounds[rows]
        yield {
            "doc_id": batch["doc_id"],
            "n_units": np.diff(units.bounds),
            "n_removed": np.bincount(rows, end - start, len(batch)),
            "removed": build_list_array(rows, len(batch), start=start, end=end),
            "kept": units.without(doc_offsets + start, doc_offsets + end).to_arrow(),
        }


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _SLICES_PER_BATCH)
        for start in range(0, count, _SLICES_PER_BATCH)
    )
