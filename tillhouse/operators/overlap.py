"""Exact search for items that co-occur in the same groups, such as products in baskets.

The public functions take `memberships_df`, with one row per (`group`, `item`) pair. The support of
an item or itemset is the number of groups that contain it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    element_at,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import lookup, tiled_join
from tillhouse.runtime import (
    RollingCheckpoint,
    checkpoint,
    checkpoint_and_measure,
    union_by_name,
)

# Groups of up to this many items are cheaper to count directly than to defer to the suffix.
SMALL_GROUP_SIZE = 32

# Computes the minimum overlap for a pair of items from the support of each.
Threshold = Callable[[Column, Column], Column]

_PAIR_COLUMNS = ("item_a", "item_b", "groups_a", "groups_b")
_PROFILE_COLUMNS = ("item", "groups", "aside", "largest_kept")


def find_overlapping_pairs(
    memberships_df: DataFrame, min_overlap: Threshold, min_support: int
) -> DataFrame:
    """Find all item pairs that share enough groups using prefix filtering (Chaudhuri et al., 2006).

    If a pair must share n groups, an item's n - 1 largest groups (its suffix) can be deferred: at
    least one shared group remains in the rest (its prefix). Candidates are generated from prefixes
    only, which avoids expanding very large groups into pairs. Suffixes are then checked only for
    candidates that can still reach their threshold. No pair is missed and all counts are exact.

    Args:
        memberships_df: scanned several times, so it should be materialized.
        min_overlap: the overlap required of a pair. Must be non-decreasing in each item's support.
        min_support: items that appear in fewer groups are excluded.

    Returns:
        Pairs with item_a < item_b, their supports (groups_a, groups_b), and the overlap `shared`.
    """
    sized_df = _with_group_sizes(memberships_df)
    profiled_df = checkpoint(
        lookup(
            sized_df,
            _build_item_profiles(sized_df, min_overlap, min_support),
            "item",
            "inner",
        ).withColumn("is_aside", col("size") > col("largest_kept"))
    )
    threshold = min_overlap(col("groups_a"), col("groups_b"))
    candidates_df = checkpoint(
        _generate_candidate_pairs(profiled_df.filter(~col("is_aside")), threshold)
    )
    return (
        union_by_name(
            [
                candidates_df.select(*_PAIR_COLUMNS, "shared"),
                _find_shared_suffix_groups(candidates_df, profiled_df),
            ]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= threshold)
    )


def _with_group_sizes(memberships_df: DataFrame) -> DataFrame:
    """Add each group's `size`, floored at `SMALL_GROUP_SIZE` to keep the lookup table small."""
    sizes_df = memberships_df.groupBy("group").agg(count("*").alias("size"))
    large_groups_df = checkpoint(sizes_df.filter(col("size") > SMALL_GROUP_SIZE))
    return lookup(memberships_df, large_groups_df, "group").fillna(
        {"size": SMALL_GROUP_SIZE}
    )


def _build_item_profiles(
    sized_df: DataFrame, min_overlap: Threshold, min_support: int
) -> DataFrame:
    """Compute each item's support (`groups`), suffix length (`aside`) and max prefix group size.

    The windows process one row per distinct group size, at most sqrt(2n) for n input rows.
    """
    item_window = Window.partitionBy("item")
    max_suffix_length = min_overlap(col("groups"), lit(min_support)) - 1
    is_suffix = (col("as_large") <= max_suffix_length) & (
        col("size") > SMALL_GROUP_SIZE
    )
    return (
        sized_df.groupBy("item", "size")
        .count()
        .withColumn("as_large", F.sum("count").over(item_window.orderBy(desc("size"))))
        .withColumn("groups", F.sum("count").over(item_window))
        .filter(col("groups") >= min_support)
        .groupBy("item", "groups")
        .agg(
            F.sum(when(is_suffix, col("count")).otherwise(0)).alias("aside"),
            F.max(when(~is_suffix, col("size"))).alias("largest_kept"),
        )
    )


def _generate_candidate_pairs(prefix_df: DataFrame, threshold: Column) -> DataFrame:
    """Return the pairs that can still reach the threshold, with their prefix overlap as `shared`.

    Any other shared group is in the suffix of the item with the lower `largest_kept`. That item is
    returned as `item`, with its suffix length as `aside`, and the other item as `partner`.
    """

    def select_side(side: str) -> DataFrame:
        profile_cols = (col(name).alias(f"{name}_{side}") for name in _PROFILE_COLUMNS)
        return prefix_df.select("group", "size", *profile_cols)

    def build_profile_struct(side: str, other_side: str) -> Column:
        profile_cols = (
            col(f"{name}_{side}").alias(name)
            for name in ("largest_kept", "aside", "item")
        )
        return struct(*profile_cols, col(f"item_{other_side}").alias("partner"))

    pairs_df = tiled_join(select_side("a"), select_side("b"), "group", "size").drop(
        "group"
    )
    return (
        pairs_df.filter(col("item_a") < col("item_b"))
        .filter(least("groups_a", "groups_b") >= threshold)
        .groupBy(*pairs_df.columns)
        .agg(count("*").alias("shared"))
        .withColumn(
            "open",
            least(build_profile_struct("a", "b"), build_profile_struct("b", "a")),
        )
        .select(*_PAIR_COLUMNS, "shared", "open.item", "open.aside", "open.partner")
        .filter(col("shared") + col("aside") >= threshold)
    )


def _find_shared_suffix_groups(
    candidates_df: DataFrame, profiled_df: DataFrame
) -> DataFrame:
    """Return one row per suffix group of a candidate's `item` that also contains its `partner`."""
    suffix_df = profiled_df.filter("is_aside").select("item", "group")
    unverified_df = lookup(
        candidates_df.filter(col("aside") > 0), suffix_df, "item", "inner"
    )
    large_group_members_df = profiled_df.filter(col("size") > SMALL_GROUP_SIZE)
    partners_df = large_group_members_df.select("group", col("item").alias("partner"))
    verified_df = lookup(unverified_df, partners_df, ["group", "partner"], "left_semi")
    return verified_df.select(*_PAIR_COLUMNS, lit(1).alias("shared"))


def find_frequent_itemsets(memberships_df: DataFrame, min_support: int) -> DataFrame:
    """Find all sets of two or more `items` whose support (`shared`) is at least `min_support`.

    Itemsets grow one item at a time by intersecting the groups of two frequent itemsets that differ
    in their last item (Eclat; Zaki, 2000). Intersections are joins, so no group is collected into
    a single row or expanded into its subsets. Items are added in ascending order of support, which
    prevents a popular item's rows from fanning out across its many co-occurring items.
    """
    frequent_items_df = (
        memberships_df.groupBy("item").count().filter(col("count") >= min_support)
    )
    memberships_df = checkpoint(
        lookup(memberships_df, frequent_items_df, "item", "left_semi")
    )

    def build_sort_key(side: str) -> Column:
        return struct(
            col(f"groups_{side}").alias("n"), col(f"item_{side}").alias("item")
        )

    items_by_support = sort_array(array(build_sort_key("a"), build_sort_key("b")))[
        "item"
    ]
    pairs_df = find_overlapping_pairs(
        memberships_df, lambda *_: lit(min_support), min_support
    )
    itemsets_df = checkpoint(pairs_df.select(items_by_support.alias("items"), "shared"))
    levels = [itemsets_df]

    items = col("items")
    ordered_pairs_df = itemsets_df.select(
        items[0].alias("last"), items[1].alias("added")
    )
    singletons_df = memberships_df.select("group", array("item").alias("items"))
    pair_extensions_df = ordered_pairs_df.withColumns(
        {"items": array("last"), "sibling": array("added")}
    )
    occurrences_df = _intersect(singletons_df, pair_extensions_df)
    rolling_checkpoint = RollingCheckpoint()
    while True:
        extensions_df, metrics = checkpoint_and_measure(
            _generate_extensions(itemsets_df, ordered_pairs_df), rows=count("*")
        )
        if not metrics["rows"]:
            return union_by_name(levels)
        occurrences_df = _intersect(rolling_checkpoint(occurrences_df), extensions_df)
        support_df = occurrences_df.groupBy("items").agg(count("*").alias("shared"))
        itemsets_df = checkpoint(support_df.filter(col("shared") >= min_support))
        levels.append(itemsets_df)


def _generate_extensions(
    itemsets_df: DataFrame, ordered_pairs_df: DataFrame
) -> DataFrame:
    """Find items to add to each itemset: those frequent both with and in place of its last item."""
    sibling = array_append(F.slice("items", 1, size("items") - 1), col("added"))
    return (
        itemsets_df.select("items", element_at("items", -1).alias("last"))
        .join(ordered_pairs_df, "last")
        .select("items", sibling.alias("sibling"), "added")
        .join(itemsets_df.select(col("items").alias("sibling")), "sibling", "left_semi")
    )


def _intersect(occurrences_df: DataFrame, extensions_df: DataFrame) -> DataFrame:
    """Return occurrences of the extended itemsets: groups containing an itemset and its sibling."""
    candidates_df = lookup(occurrences_df, extensions_df, "items", "inner")
    siblings_df = occurrences_df.withColumnRenamed("items", "sibling")
    matched_df = lookup(candidates_df, siblings_df, ["group", "sibling"], "left_semi")
    return matched_df.select(
        "group", array_append("items", col("added")).alias("items")
    )
