"""Near-duplicate detection by b-bit MinHash (Li and König, 2010), with exact verification.

1. Deduplicate documents with identical shingle sets.
2. Bucket documents that share a locality-sensitive hashing (LSH) band.
3. Within each bucket, estimate Jaccard similarity from the packed low bits of the MinHash values.
   Connect documents that may reach the threshold into candidate groups.
4. Compute full shingle sets for the candidates only, and verify matches within each group.

Boilerplate can put a large fraction of a corpus into one bucket, where estimation would take
quadratic time. Such an oversized bucket becomes a candidate group directly, and is then split
losslessly by prefix filtering on its members' rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    max_by,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    flatten_list_array,
)
from tillhouse.llm.linking import find_spanning_edges
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    materialize_join_keys,
    split_text_batches,
)
from tillhouse.llm.texts import LOWER_CASE, Texts, Words
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import earliest_per_key
from tillhouse.runtime import checkpoint, checkpoint_and_measure, union_by_name

# A pair stays a candidate if its estimate is at most this many standard deviations below threshold.
_MAX_STD_DEVIATIONS = 6.5

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s**band_rows)**bands. With the
    defaults that is 1e-8 at the threshold and 1e-11 at 0.8. A lower `percent` needs more bands.

    Attributes:
        percent: minimum Jaccard similarity of two near duplicates, as a percentage.
        bits: number of low bits kept from each MinHash value.
        tile_rows: approximate number of documents per comparison tile. Does not affect results.
        crowd_rows: larger buckets or candidate groups count as oversized. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 4
    bits: int = 2
    tile_rows: int = 1024
    crowd_rows: int = 16_384

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def plane_longs(self) -> int:
        """Number of longs per bit plane. A signature has one plane per retained bit."""
        return -(-self.minima // 64)


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A document shorter than the shingle
    size uses all its words as a single shingle. A document with no words or a null text matches
    nothing. Rows with duplicate ids are all returned and always belong to the same group.

    Returns:
        One row per document with `doc_id`, `n_shingles`, the group's smallest id as
        `component_id`, and `kept`, which is true for that id.
    """
    texts_df = select_keyed_texts(docs).select(col("doc_id").alias("node"), "text")
    sketches_df = checkpoint(
        map_batches(
            texts_df,
            partial(_sketch_batches, settings),
            "node long, n_shingles long, digest binary, bands array<long>, features array<long>",
        )
    )
    non_empty_df = sketches_df.where(col("n_shingles") > 0)
    canonical_df = non_empty_df.groupBy("digest").agg(F.min("node").alias("other"))
    duplicates_df = materialize_join_keys(
        lookup(non_empty_df, canonical_df, "digest", "inner")
        .where(col("node") != col("other"))
        .select("node", "digest", "other")
    )
    deduplicated_df = non_empty_df.join(duplicates_df, ["node", "digest"], "left_anti")
    edges_df = _find_duplicate_edges(texts_df, deduplicated_df, settings)
    components_df = connected_components(
        union_by_name([edges_df, duplicates_df.drop("digest")])
    )

    component_id = coalesce("component", "node")
    return sketches_df.join(components_df, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows have that id, keep the one whose values sort first.
    """
    id_counts_df = (
        find_near_duplicate_groups(docs, settings).groupBy("doc_id", "kept").count()
    )
    duplicates_df = materialize_join_keys(
        id_counts_df.where(~col("kept") | (col("count") > 1)).drop("count")
    )
    result_df = docs.where(isnotnull("doc_id")).join(
        duplicates_df.drop("kept"), "doc_id", "left_anti"
    )
    tied_ids_df = duplicates_df.where("kept").drop("kept")
    if not tied_ids_df.isEmpty():
        tied_rows_df = docs.join(tied_ids_df, "doc_id", "left_semi")
        result_df = union_by_name(
            [result_df, earliest_per_key(tied_rows_df, ["doc_id"], ["text"])]
        )
    return result_df.select(*docs.columns)


def _find_duplicate_edges(
    texts_df: DataFrame, sketches_df: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return enough verified edges to connect all near duplicates with distinct shingle sets."""
    is_oversized = col("size") > settings.crowd_rows
    buckets_df = checkpoint(
        _drop_singleton_groups(
            sketches_df.select("node", explode("bands").alias("group"))
        )
    )
    signatures_df = sketches_df.select("node", "features")
    estimator = EstimatedJaccard(settings)
    estimated_edges_df = find_spanning_edges(
        buckets_df.where(~is_oversized), signatures_df, estimator, settings.tile_rows
    )
    hub_edges_df = buckets_df.where(is_oversized).select(
        "node", col("hub").alias("other")
    )
    candidates_df, max_group_size = _build_candidate_groups(
        union_by_name([estimated_edges_df, hub_edges_df]), buckets_df
    )

    shingle_sets_df = checkpoint(
        map_batches(
            texts_df.join(
                materialize_join_keys(candidates_df.select("node")), "node", "left_semi"
            ),
            partial(_shingle_batches, settings),
            "node long, features array<long>",
        )
    )
    if max_group_size > settings.crowd_rows:
        oversized_df = shingle_sets_df.join(
            candidates_df.where(is_oversized), "node", "left_semi"
        )
        subgroups_df, _ = _build_candidate_groups(
            _find_prefix_filter_edges(oversized_df, settings.percent), buckets_df
        )
        candidates_df = union_by_name(
            [candidates_df.where(~is_oversized), subgroups_df]
        )
    return find_spanning_edges(
        candidates_df, shingle_sets_df, _ExactJaccard(settings), settings.tile_rows
    )


def _drop_singleton_groups(members_df: DataFrame) -> DataFrame:
    """Drop single-row groups, and add each remaining group's `size` and smallest node as `hub`."""
    groups_df = members_df.groupBy("group").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return lookup(members_df, groups_df.where(col("size") > 1), "group", "inner")


def _build_candidate_groups(
    edges_df: DataFrame, buckets_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return each connected `node` with its `group`, `size` and `hub`, plus the maximum size.

    The hub is the node with the most bucket collisions, so it is the most likely to match the rest.
    """
    collisions_df = buckets_df.groupBy("node").agg(F.sum("size").alias("company"))
    members_df = connected_components(edges_df).withColumnRenamed("component", "group")
    hubs_df = (
        members_df.join(collisions_df, "node")
        .groupBy("group")
        .agg(
            max_by("node", struct("company", "node")).alias("hub"),
            count("*").alias("size"),
        )
    )
    candidates_df, metrics = checkpoint_and_measure(
        lookup(members_df, hubs_df, "group", "inner"), largest=zeroifnull(F.max("size"))
    )
    return candidates_df, metrics["largest"]


def _find_prefix_filter_edges(shingle_sets_df: DataFrame, percent: int) -> DataFrame:
    """Connect all similar sets, and few others, by prefix filtering (Chaudhuri et al., 2006).

    A set shares at least `percent` percent of its shingles with any similar set. With both sorted
    by ascending frequency, at most the remaining fraction precedes their first common shingle.
    """
    variants_df = shingle_sets_df.withColumn("variant", F.hash("features"))
    shingles_df = variants_df.select(
        "node", "variant", explode("features").alias("group")
    )
    frequencies_df = lookup(
        shingles_df, shingles_df.groupBy("group").count(), "group", "inner"
    )
    sorted_shingles = sort_array(collect_list(struct("count", "group")))
    max_unmatched = floor(count("*") * (100 - percent) / 100).cast("int")
    prefixes_df = checkpoint(
        frequencies_df.groupBy("node", "variant")
        .agg(F.slice(sorted_shingles, 1, max_unmatched + 1).alias("prefix"))
        .select("node", inline("prefix"))
        .where(col("count") > 1)
    )
    return _drop_singleton_groups(prefixes_df).select("node", "hub")


@dataclass(frozen=True)
class EstimatedJaccard:
    """Test whether two sets may reach the Jaccard threshold, based on their packed signatures."""

    settings: MinHashSettings

    def similarity(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Return the fraction of equal MinHash values, corrected for random low-bit collisions."""
        collision_prob = 2.0**-self.settings.bits
        return (1 - mismatches / self.settings.minima - collision_prob) / (
            1 - collision_prob
        )

    def holds(self, left: Column, right: Column) -> Column:
        plane_longs = self.settings.plane_longs
        xors = [
            left[i].bitwiseXOR(right[i])
            for i in range(self.settings.bits * plane_longs)
        ]
        counts = (
            bit_count(reduce(Column.bitwiseOR, xors[i::plane_longs]))
            for i in range(plane_longs)
        )
        return self.similarity(sum(counts)) >= self._cutoff()

    def matrix(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        return self.similarity(self.differing(left, right)) >= self._cutoff()

    def differing(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Count the MinHash values whose retained bits differ, for every pair of signatures."""
        shape = (-1, self.settings.bits, self.settings.plane_longs)
        left_bits, right_bits = (
            np.asarray(side.flatten()).view(np.uint64) for side in (left, right)
        )
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for planes in zip(
            left_bits.reshape(shape).T, right_bits.reshape(shape).T, strict=True
        ):
            mismatches += np.bitwise_count(
                reduce(np.bitwise_or, map(np.bitwise_xor.outer, *planes))
            )
        return mismatches

    def _cutoff(self) -> float:
        threshold = self.settings.percent / 100
        collision_prob = 2.0**-self.settings.bits
        match_prob = threshold + (1 - threshold) * collision_prob
        std_dev = sqrt(match_prob * (1 - match_prob) / self.settings.minima) / (
            1 - collision_prob
        )
        return threshold - _MAX_STD_DEVIATIONS * std_dev


@dataclass(frozen=True)
class _ExactJaccard:
    """Test whether two full shingle sets reach the Jaccard threshold."""

    settings: MinHashSettings

    def holds(self, left: Column, right: Column) -> Column:
        overlap = size(array_intersect(left, right)).cast("long")
        return 100 * overlap >= self.settings.percent * (
            size(left) - overlap + size(right)
        )

    def matrix(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Test all pairs, computing overlaps as a product of shared-shingle incidence matrices."""
        (left_values, left_offsets), (right_values, right_offsets) = flatten_list_array(
            left
        ), flatten_list_array(right)
        codes, shingles = pd.factorize(np.concatenate([left_values, right_values]))
        codes_by_side = np.split(codes, [len(left_values)])
        left_counts, right_counts = (
            np.bincount(side, minlength=len(shingles)) for side in codes_by_side
        )
        # Comparing a tile with itself puts every shingle on both sides, so require it in two sets.
        is_shared = left_counts * right_counts > left.equals(right)

        overlap = np.zeros((len(left), len(right)))
        blocks = map(
            partial(_iter_incidence_blocks, is_shared),
            codes_by_side,
            (left_offsets, right_offsets),
        )
        for left_block, right_block in zip(*blocks, strict=True):
            overlap += left_block @ right_block.T
        union = np.add.outer(np.diff(left_offsets), np.diff(right_offsets)) - overlap
        return 100 * overlap >= self.settings.percent * union


def _iter_incidence_blocks(
    is_wanted: np.ndarray, codes: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets by selected shingles, in column blocks of bounded size."""
    mask = is_wanted[codes]
    rows = offsets_to_row_indices(bounds)[mask]
    columns = (np.cumsum(is_wanted) - 1)[codes[mask]]
    num_columns = np.count_nonzero(is_wanted)
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        block = np.zeros(
            (len(bounds) - 1, min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with row offsets."""
    words = Words.of(texts, LOWER_CASE)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = np.resize(rolling_hashes(words.symbols, width), len(words.symbols))
    for row in np.flatnonzero((lengths > 0) & (lengths < width)):
        start, end = words.bounds[row : row + 2]
        hashes[start] = rolling_hashes(words.symbols[start:end], int(end - start))[0]

    shingles = mix64(hashes[concat_ranges(words.bounds[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(offsets_to_row_indices(offsets), shingles)
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def sketch(texts: Texts, settings: MinHashSettings) -> Columns:
    """Compute each text's shingle count, 128-bit set digest, LSH band keys and packed signature."""
    shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
    non_empty = np.flatnonzero(np.diff(offsets))
    digests = np.zeros((len(texts), 2), np.uint64)
    digests[non_empty] = np.add.reduceat(
        np.column_stack([shingles, mix64(shingles)]), offsets[non_empty]
    )

    # The shingles are already hashed, so an odd multiplier is enough for each permutation.
    seeds = mix64(np.arange(1, settings.minima + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    base_hashes = shingles.astype(np.uint32) | 1
    minhashes = np.zeros((len(texts), settings.minima), np.uint64)
    for column, multiplier in zip(
        minhashes.T, seeds.astype(np.uint32) | 1, strict=True
    ):
        column[non_empty] = np.minimum.reduceat(
            base_hashes * multiplier, offsets[non_empty]
        )
    # Rehash so that a shingle's low bits are independent across permutations.
    minhashes = mix64(minhashes + seeds)

    bands = minhashes.reshape(len(texts), settings.bands, -1).sum(axis=2)
    padded = np.pad(minhashes, ((0, 0), (0, -settings.minima % 64)))
    planes = [
        np.packbits(padded >> bit & 1 == 1, axis=1) for bit in range(settings.bits)
    ]
    return {
        "n_shingles": np.diff(offsets),
        "digest": pa.array([digest.tobytes() for digest in digests]),
        "bands": _to_long_list_array(bands),
        "features": _to_long_list_array(np.hstack(planes)),
    }


def _to_long_list_array(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return pa.FixedSizeListArray.from_arrays(longs.ravel(), longs.shape[1])


def _sketch_batches(settings: MinHashSettings, batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        yield {"node": batch["node"], **sketch(texts, settings)}


def _shingle_batches(settings: MinHashSettings, batches: Batches) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
        shingle_sets = pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))
        yield {"node": batch["node"], "features": shingle_sets}
